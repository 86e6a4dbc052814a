"""Removal of long passages that an earlier document already holds.

Every run of ``k`` words is an edge of a De Bruijn graph of the corpus. Each window of ``window``
words is represented by the smallest edge hash it holds, so equal windows pick the same edge, and
only about one edge in ``(window - k) / 2`` is shuffled. An edge is stored with a hash of all the
words that a window around it can reach. Where all occurrences of an edge have the same
surroundings, the path through it does not branch: it is compacted into one row, and the earliest
document of the edge is the earliest of every window on it. Windows on paths that do branch are
verified one by one against the windows at the other source coordinates.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import map_arrays, map_columns, stored

# Odd multipliers of the two rolling hashes.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@lru_cache(maxsize=4)
def _powers(multiplier: int, size: int) -> np.ndarray:
    steps = np.full(size, multiplier, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class RollingHash:
    """Hashes of any run of words in constant time, from running sums over the word hashes."""

    def __init__(self, words: np.ndarray, multiplier: int):
        size = 1 << max(10, int(len(words)).bit_length())
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _powers(multiplier, size)[: len(words)], out=self.sums[1:])
        self.inverse = _powers(pow(multiplier, -1, 1 << 64), size)

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverse[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _window_edges(edges: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` edges, the position of its first smallest one."""
    best, reach = np.arange(len(edges)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best = np.where(edges[right] < edges[left], right, left)
        reach += step
    return best


def _edges(words: list[bytes], window: int, k: int) -> tuple[RollingHash, np.ndarray, np.ndarray]:
    first = RollingHash(_word_hashes(words), MULTIPLIERS[0])
    at = np.arange(len(words) - k + 1)
    edges = first.runs(at, at + k)
    return first, edges, _window_edges(edges, window - k + 1)


def _kept(words: list[bytes], starts: np.ndarray, window: int) -> tuple[int, int, bytes]:
    """Words, removed words and the text that stays, given the starts of removed windows."""
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.asarray(starts) + window, -1)
    gone = np.cumsum(steps[:-1]) > 0
    text = b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if len(starts) else words)
    return len(words), int(gone.sum()), text


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, k: int = 10) -> DataFrame:
    """Cut every ``window``-word passage that also starts in a document with a smaller id.

    Words are runs without ASCII white space. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed``, ``kept_text`` (the words that stay, joined by one space).
    Windows are judged on the input, not on what is left. A null text has no words. Rows that
    repeat an id must be copies of each other; a row without an id is returned uncut and is no
    source for others. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def occurrences(ids, texts):
        for doc, text in zip(ids, texts):
            words = text.encode().split()
            if len(words) < window:
                continue
            hashes, edges, chosen = _edges(words, window, k)
            at = np.unique(chosen)
            low, high = np.maximum(at - (window - k), 0), np.minimum(at + window, len(words))
            around = hashes.runs(low, high) ^ ((at - low) * 4096 + (high - at)).astype(np.uint64)
            yield edges[at].view(np.int64), around.view(np.int64), np.full(len(at), doc), at

    found = stored(
        map_arrays(docs.where("doc_id is not null and text is not null"), occurrences, "edge long, around long, doc_id long, pos int"),
        "passage-edges",
    )
    # Stored before it is joined: Spark can split a hot key only where both sides come from a plain shuffle.
    shared = stored(
        found.groupBy("edge")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.min("around").alias("a"), F.max("around").alias("b"))
        .where("first_doc < last_doc")
        .select("edge", "first_doc", (F.col("a") != F.col("b")).alias("branches")),
        "passage-shared-edges",
    )
    flags = (
        found.select("edge", "doc_id", "pos")
        .join(shared, "edge")
        .where("branches or first_doc < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.when(F.col("branches"), -1 - F.col("pos")).otherwise(F.col("pos"))).alias("flags"))
    )

    def judge(ids, texts, flags):
        for doc, text, marks in zip(ids, texts, flags):
            words = (text or "").encode().split()
            if not marks:
                yield doc, len(words), 0, b" ".join(words).decode(), None, None, None, None
                continue
            hashes, edges, chosen = _edges(words, window, k)
            marks = np.array(marks)
            gone = np.flatnonzero(np.isin(chosen, marks[marks >= 0]))
            open_ = np.flatnonzero(np.isin(chosen, -1 - marks[marks < 0]))
            if not len(open_):
                n, removed, kept = _kept(words, gone, window)
                yield doc, n, removed, kept.decode(), None, None, None, None
                continue
            second = RollingHash(_word_hashes(words), MULTIPLIERS[1])
            yield (doc, len(words), None, text, gone, open_, hashes.runs(open_, open_ + window).view(np.int64),
                   second.runs(open_, open_ + window).view(np.int64))

    judged = stored(
        map_columns(
            docs.join(flags, "doc_id", "left"), judge,
            "doc_id long, n_words long, n_removed long, text string, gone array<int>, open array<int>, h1 array<long>, h2 array<long>",
        ),
        "passage-judged",
    )
    windows = judged.where("open is not null").select("doc_id", F.explode(F.arrays_zip("open", "h1", "h2")).alias("w")).select("doc_id", "w.*")
    repeated = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    earliest = stored(repeated.drop("last_doc"), "passage-earliest")
    verified = windows.join(earliest, ["h1", "h2"]).where("first_doc < doc_id").groupBy("doc_id").agg(F.collect_list("open").alias("verified"))

    def finish(ids, texts, gone, verified):
        for doc, text, a, b in zip(ids, texts, gone, verified):
            n, removed, kept = _kept(text.encode().split(), np.unique(np.array([*a, *(b or ())], np.int64)), window)
            yield doc, n, removed, kept.decode()

    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    late = judged.where("open is not null").select("doc_id", "text", "gone").join(verified, "doc_id", "left")
    done = judged.where("open is null").select("doc_id", "n_words", "n_removed", F.col("text").alias("kept_text"))
    return done.unionByName(map_columns(late, finish, schema))
