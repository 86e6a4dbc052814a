"""Exact percentile classes A / B / C over a global rank, without a single-task window.

The rank of a row is its position ascending by (score, key). A row of rank ``r`` among ``n`` is
class C when ``100(r-1) <= 55(n-1)``, B when ``100(r-1) <= 85(n-1)``, and A otherwise.

A ``Window.orderBy(score)`` would send every row to one task. Instead:

1. Count rows per distinct score. Scores are rounded to two decimals in [0, 100], so this
   histogram has at most 10,001 rows whatever the data size; running sums over it give each
   score's first rank.
2. A score whose whole rank range falls inside one class gets that class directly.
3. At most two scores straddle a cut. Only their (score, key) pairs are ranked, and even a tie
   holding a third of all rows is split: the pairs are range-partitioned on (score, key), the
   partition layout is checkpointed to the shared checkpoint folder, and per-partition counts
   (a table of at most twice the partition count) turn local row numbers into exact ranks. The
   result is the score and key at each cut: one row per ranking, whatever the data size.

The large table is scanned, never shuffled, by the ranking itself. Callers should pass a
materialised input (checkpointed or written), since it is read more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import ScoringConfig


def cut_rank(n, pct: int):
    """Largest rank that falls at or below ``pct`` percent: ``floor(pct * (n - 1) / 100) + 1``."""
    return F.floor((n - F.lit(1)) * F.lit(pct) / F.lit(100)).cast("long") + F.lit(1)


def _score_ranges(df: DataFrame, score: str, cut_c_pct: int, cut_b_pct: int, by: list) -> DataFrame:
    hist = df.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_k"))
    # The histogram holds at most one row per group and distinct two-decimal score (10,001 per
    # group), so these windows run over a bounded table.
    before = Window.partitionBy(*by).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*by).orderBy(score).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hist = hist.select(
        *by,
        score,
        "_k",
        F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_o"),
        F.sum("_k").over(everything).alias("_n"),
    )
    c1 = cut_rank(F.col("_n"), cut_c_pct)
    c2 = cut_rank(F.col("_n"), cut_b_pct)
    lo, hi = F.col("_o") + 1, F.col("_o") + F.col("_k")
    fixed = F.when(hi <= c1, F.lit("C")).when((lo > c1) & (hi <= c2), F.lit("B")).when(lo > c2, F.lit("A"))
    return hist.select(
        *by,
        score,
        "_k",
        fixed.alias("_fixed"),
        (c1 - F.col("_o")).alias("_t1"),
        F.least(c2 - F.col("_o"), F.col("_k")).alias("_t2"),
    )


def tied_keys(df: DataFrame, ranges: DataFrame, score: str, key: str, by: list) -> DataFrame:
    """For each straddling (group, score), the keys at within-score ranks ``_t1`` and ``_t2``."""
    spark = df.sparkSession
    gs = [*by, score]
    # At most two straddling scores per group.
    straddling = F.broadcast(ranges.where(F.col("_fixed").isNull()).select(*gs, "_t1", "_t2"))
    pairs = df.select(*gs, key).join(straddling.select(*gs), gs, "left_semi")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        pairs.repartitionByRange(parts, *gs, key)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy(*gs, "_part").agg(F.count(F.lit(1)).alias("_pk"))
    prior = Window.partitionBy(*gs).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_before", F.coalesce(F.sum("_pk").over(prior), F.lit(0)))
    # Only partitions holding a cut rank need local row numbers.
    targets = per_part.join(straddling, gs).where(
        ((F.col("_t1") > F.col("_before")) & (F.col("_t1") <= F.col("_before") + F.col("_pk")))
        | ((F.col("_t2") > F.col("_before")) & (F.col("_t2") <= F.col("_before") + F.col("_pk")))
    )
    local = Window.partitionBy(*gs, "_part").orderBy(key)
    ranked = ranged.join(F.broadcast(targets), [*gs, "_part"]).withColumn(
        "_j", F.col("_before") + F.row_number().over(local)
    )
    return (
        ranked.where((F.col("_j") == F.col("_t1")) | (F.col("_j") == F.col("_t2")))
        .groupBy(*gs)
        .agg(
            F.max(F.when(F.col("_j") == F.col("_t1"), F.col(key))).alias("_key1"),
            F.max(F.when(F.col("_j") == F.col("_t2"), F.col(key))).alias("_key2"),
        )
    )


def percentile_class(
    df: DataFrame,
    score: str = "composite_score",
    key: str = "person_id",
    out: str = "lead_class",
    cfg: ScoringConfig | None = None,
    by=(),
) -> DataFrame:
    """``df`` plus (or with replaced) ``out``: the exact percentile class of each row.

    With ``by`` columns, rows are ranked separately within each group (for example one
    ranking per scoring date); the histogram is then bounded by groups times 10,001.
    """
    cfg = cfg or ScoringConfig()
    by = list(by)
    base = df.drop(out) if out in df.columns else df
    ranges = _score_ranges(base, score, cfg.cut_c_pct, cfg.cut_b_pct, by)
    ties = tied_keys(base, ranges, score, key, by)
    below_c, below_b = F.col("_t1") >= 1, F.col("_t2") >= 1
    # One row per ranking: the highest score wholly in C and in B, and the last key of each tie that is cut.
    cuts = ranges.join(ties, [*by, score], "left").groupBy(*by).agg(
        F.max(F.when(F.col("_fixed") == "C", F.col(score))).alias("_c"),
        F.max(F.when(F.col("_fixed") == "B", F.col(score))).alias("_b"),
        F.max(F.when(F.col("_fixed").isNull() & below_c, F.struct(score, "_key1"))).alias("_tie_c"),
        F.max(F.when(F.col("_fixed").isNull() & below_b, F.struct(score, "_key2"))).alias("_tie_b"),
    )
    cuts = cuts.select(*by, "_c", "_b", F.col("_tie_c")[score].alias("_sc"), F.col("_tie_c._key1").alias("_kc"),
                       F.col("_tie_b")[score].alias("_sb"), F.col("_tie_b._key2").alias("_kb"))
    if by:
        ranked, cut = base.join(F.broadcast(cuts), by), F.col
    else:
        row = cuts.first()
        ranked, cut = base, lambda name: F.lit(row[name])
    s, k = F.col(score), F.col(key)

    def up_to(whole, tied, last_key):
        return (s <= cut(whole)) | (s < cut(tied)) | ((s == cut(tied)) & (k <= cut(last_key)))

    cls = F.when(up_to("_c", "_sc", "_kc"), F.lit("C")).when(up_to("_b", "_sb", "_kb"), F.lit("B")).otherwise(F.lit("A"))
    return ranked.select(*[F.col(c) for c in base.columns], cls.alias(out))
