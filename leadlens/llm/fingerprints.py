"""Threshold-scaled document fingerprints, in Spark SQL functions only.

A fingerprint keeps every shingle hash below a fixed share of the hash range. Its size follows
the text, two fingerprints merge by set union, and the overlap of two estimates resemblance and
containment even where one text is much longer than the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = "[ \\t-\\r]+"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def fingerprint(text: Column, words: int = 5, one_in: int = 4) -> Column:
    """Sorted distinct hashes of the ``words``-word shingles that fall below 1/``one_in`` of the range.

    A text with fewer words is one shingle. If no hash is that low, the lowest one is kept, so only
    a null, empty or blank text has an empty fingerprint. Equal texts have equal fingerprints.
    """
    least = -(1 << 63)
    limit = F.lit(least + (1 << 64) // one_in)
    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")
    hashes = _let(tokens, lambda t: F.when(F.size(t) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(t) - (words - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(t, i, words)))).otherwise(F.array().cast("array<bigint>")))
    return _let(hashes, lambda h: _let(F.filter(h, lambda x: x < limit), lambda low: F.when(
        (F.size(low) == 0) & (F.size(h) > 0), F.array(F.array_min(h))).otherwise(F.array_sort(F.array_distinct(low)))))


def _low(hashes: Column, one_in: int) -> Column:
    return F.filter(hashes, lambda h: h < F.lit(-(1 << 63) + (1 << 64) // one_in))


def merge(a: Column, b: Column, one_in: int = 4) -> Column:
    """The fingerprint of all shingles of two texts; ``one_in`` as for their fingerprints."""
    # A lowest hash that stands in for none below the limit goes once the other text has one.
    return _let(F.array_sort(F.array_union(a, b)), lambda both: _let(_low(both, one_in), lambda low: F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))))


def resemblance(a: Column, b: Column) -> Column:
    """Shared share of all shingles of two fingerprints, 0 to 1; two empty ones are alike."""
    return _let(F.size(F.array_intersect(a, b)), lambda both: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(both / (F.size(a) + F.size(b) - both)))


def containment(a: Column, b: Column, one_in: int = 4) -> Column:
    """Share of the shingles of ``a`` that ``b`` holds, 0 to 1; an empty text is in any other.

    Null if ``a`` is too short to tell: none of its hashes is below the limit, and ``b`` has another fingerprint.
    """
    low = _low(a, one_in)
    return F.when((F.size(a) == 0) | (a == b), 1.0).when(F.size(low) > 0, F.size(F.array_intersect(low, b)) / F.size(low))


def _longs(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def with_next(rows: DataFrame, key: str, columns: dict[str, str], rows_per_range: int = 2000, max_ranges: int = 10_000) -> DataFrame:
    """Add to each row columns of the row with the next smaller ``key`` (after the last: of the first).

    ``columns`` maps source names to new names. The keys (long, null as the smallest) are cut into
    ranges of about equal size, so no single task orders all rows. The first row of each range is
    also sent to the range before it. Ranges number ``max_ranges`` at most, which bounds what the
    driver holds. Rows that repeat a key follow each other.
    """
    rows = rows.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))))
    ranges = min(max_ranges, rows.count() // rows_per_range + 1)
    cuts = rows.select(F.percentile_approx("_key", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges + 100)).first()[0] or [0]
    cuts = sorted(set(cuts))
    step = int(len(cuts) ** 0.5) + 1
    blocks = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    below = lambda values: F.size(F.filter(values, lambda c: c < F.col("_key")))
    block = below(_longs([b[-1] for b in blocks]))  # whole blocks of cuts below the key, then cuts in the next block
    rows = rows.withColumn("_range", F.least(block * step, F.lit(len(cuts))) + below(F.slice(_longs(cuts), block * step + 1, F.lit(step))))
    tops = rows.groupBy("_range").agg(F.max("_key").alias("top")).orderBy("_range").collect()
    if not tops:
        return rows.select(*(c for c in rows.columns if c not in ("_key", "_range")), *(F.col(c).alias(n) for c, n in columns.items()))
    at = {r["_range"]: i for i, r in enumerate(tops)}
    guests = [0] * (len(cuts) + 1), [-1] * (len(cuts) + 1)
    for r, i in at.items():  # the first row of a range follows the last one of the range above
        guests[0][r], guests[1][r] = tops[i]["top"], tops[(i + 1) % len(tops)]["_range"]
    top, target = (F.element_at(_longs(g), F.col("_range") + 1) for g in guests)
    places = F.when(F.col("_key") == top, F.array(F.struct(F.col("_range").cast("long").alias("range"), F.lit(False).alias("guest")), F.struct(target.alias("range"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(F.col("_range").cast("long").alias("range"), F.lit(False).alias("guest"))))
    order = Window.partitionBy("_place.range").orderBy(F.col("_place.guest"), F.col("_key").desc())
    rows = rows.withColumn("_place", F.explode(places))
    return rows.withColumns({n: F.lead(c).over(order) for c, n in columns.items()}).where("not _place.guest").drop("_key", "_range", "_place")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, one_in: int = 4) -> DataFrame:
    """Fingerprint each text, the next document and an edited text made of both.

    The edited text has its last third (rounded down, in code points) replaced by as many code
    points from the start of the next document in descending order of ids. Returns ``doc_id``,
    ``n_chars``, ``edited_text``, both fingerprints, and the resemblance of the first to that of
    the edited text (``near_edited``) and of the next document (``near_next``). Null counts as empty.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", fingerprint(F.col("text"), words, one_in))
    rows = with_next(docs, "doc_id", {"text": "next_text", "fingerprint": "next_fingerprint"})
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    rows = rows.withColumn("edited_text", F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut)))
    # The generator keeps the optimizer from computing the fingerprint again for each use.
    rows = rows.withColumn("edited_fingerprint", F.explode(F.array(fingerprint(F.col("edited_text"), words, one_in))))
    return rows.select("doc_id", n.cast("long").alias("n_chars"), "edited_text", "fingerprint", "edited_fingerprint",
                       resemblance(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       resemblance(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
