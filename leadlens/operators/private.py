"""Describing leads in groups too large to single anybody out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.rounding import hundredths
from leadlens.operators.activation import materialize

TRAITS = ("estimated_age", "region", "level_label")


def private_groups(leads: DataFrame, k: int = 20) -> DataFrame:
    """Split the leads by age, region and level as far as every group keeps at least ``k`` of them.

    All groups are cut at once, again and again, each where its smaller part stays largest (ties: age
    before region before level, then the lower value; nulls are lowest). The leads are first counted per
    combination of the three values, so all further work grows with the combinations, not with the leads.
    Returns the values in each group, its leads, those of class A and their mean score; nothing for fewer than ``k`` leads.
    """
    sums = [F.sum(c).alias(c) for c in ("leads", "class_a", "score")]
    cells = leads.select(*TRAITS, F.lit(1).alias("leads"), (F.col("lead_class") == "A").cast("long").alias("class_a"), hundredths(F.col("composite_score")).alias("score"))
    cells = materialize(cells.groupBy(*TRAITS).agg(*sums).withColumn("part", F.lit("")))
    age, region, level = map(F.col, TRAITS)
    none = F.lit(None)
    values = F.explode(F.array(
        F.struct(F.lit(0).alias("trait"), age.cast("long").alias("number"), none.cast("string").alias("text")),
        F.struct(F.lit(1).alias("trait"), none.cast("long").alias("number"), region.alias("text")),
        F.struct(F.lit(2).alias("trait"), none.cast("long").alias("number"), level.alias("text")))).alias("value")
    finished = []
    while True:
        counts = cells.select("part", values, "leads").groupBy("part", "value").agg(F.sum("leads").alias("leads"))
        trait = Window.partitionBy("part", "value.trait")
        lower, total = F.sum("leads").over(trait.orderBy("value")), F.sum("leads").over(trait)
        cuts = counts.select("part", "value", F.least(lower, total - lower).alias("smaller")).where(F.col("smaller") >= k)
        cuts = cuts.groupBy("part").agg(F.min(F.struct((-F.col("smaller")).alias("order"), "value")).alias("best")).select("part", F.col("best.value").alias("cut"))
        higher = lambda value, cut: F.coalesce(value > cut, value.isNotNull() & cut.isNull())
        beyond = (F.when(F.col("cut.trait") == 0, higher(age, F.col("cut.number"))).when(F.col("cut.trait") == 1, higher(region, F.col("cut.text")))
                  .when(F.col("cut.trait") == 2, higher(level, F.col("cut.text"))))
        split = materialize(cells.join(cuts, "part", "left").withColumn("beyond", beyond).drop("cut"))
        finished.append(split.where("beyond is null").drop("beyond"))
        cells = split.where("beyond is not null").withColumn("part", F.concat("part", F.col("beyond").cast("int").cast("string"))).drop("beyond")
        if cells.isEmpty():
            break
    groups = finished[0]
    for more in finished[1:]:
        groups = groups.unionByName(more)

    def distinct(column: str, name: str):
        missing = F.when(F.bool_or(F.col(column).isNull()), F.array(none.cast(leads.schema[column].dataType))).otherwise(F.array().cast(f"array<{leads.schema[column].dataType.simpleString()}>"))
        return F.concat(missing, F.sort_array(F.collect_set(column))).alias(name)

    found = groups.groupBy("part").agg(*[distinct(c, n) for c, n in zip(TRAITS, ("ages", "regions", "levels"))], *sums).where(F.col("leads") >= k)
    return found.select("ages", "regions", "levels", "leads", "class_a", (F.col("score") / 100.0 / F.col("leads")).alias("mean_score"))
