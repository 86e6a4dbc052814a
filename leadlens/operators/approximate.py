"""Approximate score quantiles and classes for very large populations.

``percentile_approx`` keeps a fixed-size Greenwald-Khanna summary per partition and merges them,
so its cost does not grow with group size. With ``accuracy`` 10,000 the rank error is at most
n / 10,000, far inside a 1% tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.config import ScoringConfig
from leadlens.operators.ranking import tied_keys

ACCURACY = 10000


def approx_score_quantiles(scored: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    q = F.percentile_approx("composite_score", [0.25, 0.5, 0.75], accuracy)
    return scored.agg(q.alias("_q")).select(
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75")
    )


def approx_percentile_class(scores: DataFrame, cfg: ScoringConfig | None = None, accuracy: int = ACCURACY) -> DataFrame:
    """Classes A / B / C from approximate cut points instead of an exact global rank.

    Two map-side aggregates return the approximate scores at the class boundaries and the counts
    below and at them; the rows tied at a boundary score are then ranked by key, whole keys
    compared. Rows far from a boundary get their exact class, rows near it either neighbouring
    class, and the class never decreases as the score rises.
    """
    cfg = cfg or ScoringConfig()
    s, key = F.col("composite_score"), F.col("person_id")
    first = scores.agg(
        F.percentile_approx(s, [cfg.cut_c_pct / 100.0, cfg.cut_b_pct / 100.0], accuracy).alias("v"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    n = first["n"]
    if not n:
        return scores.select("person_id", F.lit(None).cast("string").alias("lead_class")).limit(0)
    v1, v2 = first["v"]
    c1 = (cfg.cut_c_pct * (n - 1)) // 100 + 1
    c2 = (cfg.cut_b_pct * (n - 1)) // 100 + 1
    counts = scores.agg(
        F.count_if(s < v1).alias("b1"), F.count_if(s == v1).alias("e1"),
        F.count_if(s < v2).alias("b2"), F.count_if(s == v2).alias("e2"),
    ).first()
    # How many of the rows tied at each boundary score fall below the boundary.
    t1 = min(max(c1 - counts["b1"], 0), counts["e1"])
    t2 = min(max(c2 - counts["b2"], 0), counts["e2"])
    ties = [(v1, t1, t2)] if v1 == v2 else [(v1, t1, 0), (v2, 0, t2)]
    boundaries = scores.sparkSession.createDataFrame(
        [(v, None, below_c, below_b) for v, below_c, below_b in ties], "composite_score double, _fixed string, _t1 long, _t2 long"
    )
    last = {r["composite_score"]: r for r in tied_keys(scores, boundaries, "composite_score", "person_id", []).collect()}

    def up_to(score, name):
        found = last.get(score)
        return F.lit(False) if found is None or found[name] is None else (s == score) & (key <= found[name])

    cls = (
        F.when((s < v1) | up_to(v1, "_key1"), F.lit("C"))
        .when((s < v2) | up_to(v2, "_key2"), F.lit("B"))
        .otherwise(F.lit("A"))
    )
    return scores.select("person_id", cls.alias("lead_class"))
