"""Groups of spelling variants: rare words and the frequent word one edit away from them.

Letters are hashed to a few symbols, so that a vocabulary shrinks to far fewer reduced words. One
edit of a word is at most one edit of its reduced word. Every reduced word therefore generates its
neighbourhood, which is joined with the reduced words that exist, and only words of joined classes
are compared in full. An added symbol is a deleted one seen from the other word, and of two symbols
that replace each other the smaller can always be the new one; so each pair of reduced words is
generated once, from one side.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import map_arrays, stored

LETTERS = r"[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BASE = 0x9E3779B97F4A7C15  # odd, so that powers of it can be divided by it again


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of Latin letters with ``min_length`` or more.

    A-Z become lower case, other letters stay. Null texts have no words; repeated rows count again.
    """
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"({LETTERS}{{{min_length},}})"), 1)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, SMALL))


def _reduced(words: list[str], symbols: int):
    """Per word length: positions of the words, their symbols (1 to ``symbols``) and sums of symbol times power."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join([words[i] for i in at.tolist()]).encode("utf-32-le"), np.uint32).reshape(-1, length)
        marks = (letters * np.uint64(BASE) >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)
        powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(length - 1, BASE, np.uint64)))
        sums = np.cumsum(marks * powers, axis=1, dtype=np.uint64)
        yield at, marks, powers, sums


def shapes(words: list[str], symbols: int) -> np.ndarray:
    """A 64-bit number for each word's reduced word."""
    out = np.zeros(len(words), np.uint64)
    for at, _, _, sums in _reduced(words, symbols):
        out[at] = sums[:, -1]
    return out


def neighbourhood(words: list[str], symbols: int):
    """(shape of the word, shape at most one edit away): itself, each deletion, each smaller symbol."""
    inverse = np.uint64(pow(BASE, -1, 1 << 64))
    for _, marks, powers, sums in _reduced(words, symbols):
        own = sums[:, -1]
        yield own, own
        before = np.concatenate([np.zeros((len(own), 1), np.uint64), sums[:, :-1]], axis=1)
        # Deleting any of several equal symbols in a row gives the same word.
        new = np.diff(marks, axis=1, prepend=np.uint64(0)) != 0
        yield np.broadcast_to(own[:, None], new.shape)[new], (before + (own[:, None] - sums) * inverse)[new]
        for symbol in range(1, symbols):
            row, place = np.nonzero(marks > symbol)
            yield own[row], own[row] - (marks[row, place] - np.uint64(symbol)) * powers[place]


def spelling_forms(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, symbols: int = 8) -> DataFrame:
    """The near words, the more usual form and the root of every word.

    ``words`` has a row per occurrence in column ``word``; other columns and null words are ignored.
    Words of ``min_length`` code points and ``min_count`` occurrences (``n``) take part. Two are near
    if they differ by one inserted, deleted or replaced code point. ``form`` is the near word of
    largest ``n`` (ties: the smallest in code-point order) if that is at least ``ratio`` times the
    word's own, else null. ``root`` is the last word reached over forms, the word itself if it has
    none. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``; no rows for no words.
    """
    if ratio < 2:
        raise ValueError("With a ratio under 2 two words could each be the form of the other")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)

    def shaped(found, counts):
        yield found, counts, shapes(found, symbols).view(np.int64)

    vocabulary = stored(map_arrays(counted, shaped, "word string, n long, shape long", rows=8192), "spelling-words")

    def around(found):
        for own, near in neighbourhood(found, symbols):
            yield own.view(np.int64), near.view(np.int64)

    # Any word of a class gives the class's reduced word.
    classes = stored(vocabulary.groupBy("shape").agg(F.min("word").alias("word")), "spelling-classes")
    edits = map_arrays(classes.select("word"), around, "a long, b long", rows=2048)
    joined = stored(edits.join(classes.select(F.col("shape").alias("b")), "b"), "spelling-neighbours")
    side = lambda end: vocabulary.select(F.col("shape").alias(end), F.struct("word", "n").alias(f"{end}_word"))
    near = (
        joined.join(side("a"), "a").join(side("b"), "b")
        # Within a class both orders of two words turn up.
        .where("(a != b or a_word.word < b_word.word) and levenshtein(a_word.word, b_word.word, 1) = 1")
        .select(F.explode(F.array(F.struct(F.col("a_word").alias("own"), F.col("b_word").alias("other")), F.struct(F.col("b_word").alias("own"), F.col("a_word").alias("other")))).alias("pair"))
        .select("pair.own.word", (-F.col("pair.other.n")).alias("rank"), F.col("pair.other.word").alias("form"))
    )
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("rank", "form")).alias("best"))
    usual = F.col("best.rank") * -1 >= F.col("n") * ratio
    forms = stored(
        vocabulary.select("word", "n").join(best, "word", "left")
        .select("word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n")),
        "spelling-forms",
    )
    # Each step multiplies n by ``ratio`` at least, so chains are short; every pass doubles the steps taken.
    chains = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        after = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(chains.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        chains = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
