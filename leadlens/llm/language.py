"""Language identification with unigram pieces, summed over all segmentations of each word."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.pieces import tokenizer_of
from leadlens.llm.tables import map_columns

UNDETERMINED = "und"
CACHED_WORDS = 400_000
UNKNOWN = 1e-9  # probability of a character that no piece covers
PART = 30  # characters; sums over longer words leave the range of a double unless they are rescaled


@dataclass
class LanguageModel:
    """Probabilities of each piece (rows) in each language (columns)."""

    languages: list[str]
    pieces: list[str]
    table: np.ndarray
    priors: np.ndarray
    _ids: dict = field(default_factory=dict, repr=False)
    _seen: dict = field(default_factory=dict, repr=False)
    _sums: np.ndarray | None = field(default=None, repr=False)

    def _edges(self, texts: list[str]) -> np.ndarray:
        """Every place at which a piece stands in one of the texts, packed and sorted by its end."""
        if not self._ids:
            for piece in self.pieces:  # -1: the start of a piece, but none itself
                for end in range(1, len(piece)):
                    self._ids.setdefault(piece[:end], -1)
            self._ids |= {piece: i for i, piece in enumerate(self.pieces)}
        find, found = self._ids.get, []
        for row, text in enumerate(texts):
            for start in range(len(text)):
                for end in range(start + 1, len(text) + 1):
                    piece = find(text[start:end])
                    if piece is None:
                        break
                    if piece >= 0:
                        found.append(end << 48 | row << 32 | start << 24 | piece)
        return np.sort(np.array(found, np.int64))

    def _forward(self, texts: list[str]) -> np.ndarray:
        """Log probabilities of texts of up to ``PART`` characters, all segmentations summed."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        edges = self._edges(texts)
        cuts = np.searchsorted(edges >> 48, np.arange(lengths.max(initial=0) + 2))
        reach = np.zeros((lengths.max(initial=0) + 1, len(texts), len(self.languages)))
        reach[0] = 1
        for end in range(1, len(reach)):
            step = edges[cuts[end] : cuts[end + 1]]
            row = step >> 32 & 0xFFFF
            steps = reach[step >> 24 & 0xFF, row] * self.table[step & 0xFFFFFF]
            for k in range(len(self.languages)):
                reach[end, :, k] = np.bincount(row, steps[:, k], len(texts)) + UNKNOWN * reach[end - 1, :, k]
        return np.log(reach[lengths, np.arange(len(texts))])

    def _forward_long(self, text: str) -> np.ndarray:
        """Like :meth:`_forward` for one text of any length; only what the next pieces can reach is held."""
        ahead, scale, find = [np.ones(len(self.languages))], 0.0, self._ids.get
        for start in range(len(text)):
            here = ahead.pop(0)
            if here.max() < 1e-100:
                here, ahead, scale = here * 1e100, [a * 1e100 for a in ahead], scale - 100 * np.log(10)
            if not ahead:
                ahead.append(np.zeros(len(here)))
            ahead[0] = ahead[0] + UNKNOWN * here
            for end in range(start + 1, len(text) + 1):
                piece = find(text[start:end])
                if piece is None:
                    break
                if piece >= 0:
                    ahead += [np.zeros(len(here)) for _ in range(end - start - len(ahead))]
                    ahead[end - start - 1] = ahead[end - start - 1] + here * self.table[piece]
        with np.errstate(divide="ignore"):
            return np.log(ahead[0]) + scale

    def words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        texts = ["▁" + w for w in words]
        short = [i for i, text in enumerate(texts) if len(text) <= PART]
        out = np.zeros((len(words), len(self.languages)))
        for at in range(0, len(short), 20_000):
            rows = short[at : at + 20_000]
            out[rows] = self._forward([texts[i] for i in rows])
        for i, text in enumerate(texts):
            if len(text) > PART:
                self._edges([])
                out[i] = self._forward_long(text)
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text, and its posterior probability."""
        split = [t.lower().split() if self.languages and t and any(map(str.isalpha, t)) else [] for t in texts]
        new = set().union(*split)
        if self._sums is None or len(self._seen) + len(new.difference(self._seen)) > len(self._sums):
            self._seen.clear()
            self._sums = np.zeros((max(CACHED_WORDS, len(new)), len(self.languages)))
        new = sorted(new.difference(self._seen))
        at = len(self._seen)
        self._sums[at : at + len(new)] = self.words(new)
        self._seen.update(zip(new, range(at, at + len(new))))
        out = []
        for words in split:
            if not words:
                out.append((UNDETERMINED, 0.0))
                continue
            total = self.priors + self._sums[np.fromiter(map(self._seen.__getitem__, words), np.int64, len(words))].sum(0)
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            out.append((self.languages[best], float(odds[best] / odds.sum())))
        return out


def train_languages(docs: DataFrame, vocabulary: str, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", per_language: int = 1500) -> LanguageModel:
    """Learn piece probabilities from rows with a text and a language.

    ``vocabulary`` is the path of a SentencePiece model; only its list of pieces is used, with a
    count of the pieces each language's words fall into. About ``per_language`` documents of each
    language are used, picked by a hash of their id; their counts are summed in Spark, so the
    driver gets at most one row for each piece and language. Without such rows the model knows no
    language and predicts none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], [], np.zeros((0, 0)), np.zeros(0))
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) < shares[F.col("lang")])
    with open(vocabulary, "rb") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(langs, texts):
        tokenizer = tokenizer_of(shared.value)
        sums: dict[tuple, int] = {}
        for lang, text in zip(langs, texts):
            for piece in tokenizer.encode(" ".join(text.lower().split()), num_threads=1):
                sums[lang, piece] = sums.get((lang, piece), 0) + 1
        yield from ((lang, piece, n) for (lang, piece), n in sums.items())

    used = map_columns(chosen.select("lang", "text"), count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    tokenizer = tokenizer_of(model)
    languages, size = sorted(counts), tokenizer.get_piece_size()
    table = np.full((size, len(languages)), 0.1)
    for lang, piece, n in used:
        table[piece, languages.index(lang)] += n
    seen = table.max(1) > 0.1  # what no sampled text uses tells no languages apart
    plain = [i for i in range(size) if seen[i] and not (tokenizer.is_control(i) or tokenizer.is_byte(i) or tokenizer.is_unknown(i))]
    table /= table.sum(0)
    priors = np.log([counts[lang] / sum(counts.values()) for lang in languages])
    return LanguageModel(languages, [tokenizer.id_to_piece(i) for i in plain], table[plain], priors)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (posterior, 0 to 1) for every row.

    A text that is null or has no letter gets ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(ids, texts):
        for doc, found in zip(ids, shared.value.predict(texts)):
            yield doc, *found

    return map_columns(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")), predict, f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
