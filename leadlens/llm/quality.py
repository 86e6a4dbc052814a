"""Text quality from compression: does a text shrink more with a dictionary of good or of bad text?"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import map_columns

PIECE = 500  # bytes of one training sample of a dictionary
CHUNK = 1000  # bytes compressed at a time, so that the dictionary counts for long texts too
LEVEL = 3


@dataclass
class CompressionClassifier:
    """Two zstandard dictionaries and the weights that turn compressed sizes into a probability."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):  # compressors are made anew in each worker
        return self.__dict__ | {"_compressors": None}

    def features(self, text: str | None) -> list[float]:
        """Normalised size difference (positive: closer to good text), and the size per byte."""
        if self._compressors is None:
            self._compressors = [_compressor(d) for d in (self.good, self.bad)]
        raw = (text or "").encode()
        good, bad = (sum(len(c.compress(raw[i : i + CHUNK])) for i in range(0, max(1, len(raw)), CHUNK)) for c in self._compressors)
        least = min(good, bad)
        lead, rate = (bad - good) / least, min(1.0, least / max(1, len(raw)))
        return [1.0, lead, np.tanh(8 * lead), rate, rate * rate]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.features(text), self.weights), -500, 500))))


UNTRAINED = CompressionClassifier(b" " * 8, b" " * 8, np.zeros(5))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def _dictionary(texts: list[bytes], size: int) -> bytes:
    pieces = [t[i : i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
    pieces = [pieces[i] for i in np.random.default_rng(7).permutation(len(pieces))[: 100 * size // PIECE]]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too few samples: take them as they are
        return b" ".join(pieces)[:size] or b"        "


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, x.T @ (p - y) + ridge * weights)
    return weights


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  per_class: int = 3000, dictionary_bytes: int = 112 << 10) -> CompressionClassifier:
    """Learn from labelled documents: label 1 is good text, 0 is bad, null is left out.

    About ``per_class`` whole documents of each label are used, picked by a hash of their id. Three quarters of the sample make the dictionaries, the rest fits the
    score. Where labels or texts of one kind are missing, every text scores 0.5.
    """
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1) and id is not null")
    counts = dict(map(tuple, labelled.groupBy("label").count().collect()))
    if len(counts) < 2:
        return UNTRAINED
    pick = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("label") == 1, min(1.0, per_class / counts[1])).otherwise(min(1.0, per_class / counts[0]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    chosen = texts.join(F.broadcast(labelled.where(pick < share)), "id").select("id", "label", "text")
    rows = sorted((str(i), label, text) for i, label, text in chosen.collect())
    if {r[1] for r in rows} != {0, 1}:
        return UNTRAINED
    order = np.random.default_rng(3).permutation(len(rows))
    fit = [rows[i] for i in order[: max(2, len(rows) // 4)]]
    model = [rows[i] for i in order[len(fit) :]] if len(rows) > 20 else rows
    good, bad = (_dictionary([t.encode() for _, label, t in model if label == kind], dictionary_bytes) for kind in (1, 0))
    trained = CompressionClassifier(good, bad, np.zeros(5))
    fit = fit if {r[1] for r in fit} == {0, 1} else rows
    trained.weights = _fit(np.array([trained.features(t) for _, _, t in fit]), np.array([label for _, label, _ in fit]))
    return trained


def score_quality(docs: DataFrame, model: CompressionClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; a null text counts as empty."""
    def score(ids, texts):
        for doc, text in zip(ids, texts):
            yield doc, model.score(text)

    return map_columns(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")), score, f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double")
