"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (columns ``a``, ``b``): the smallest node reachable.

    Each round every root takes on the smallest root next to its tree and then all nodes skip to
    their root's root, so the number of rounds grows with the logarithm of the longest path.
    Links inside one tree are dropped as the rounds go on. Every round is written to the shared
    folder; nothing but the count of open links reaches the driver.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    roots = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")), "roots")
    while not links.isEmpty():
        smaller = links.select(F.greatest("a", "b").alias("root"), F.least("a", "b").alias("up")).groupBy("root").agg(F.min("up").alias("up"))
        # A tree of steps from root to smaller root, followed until every step ends at a top.
        steps = stored(smaller, "steps")
        while True:
            above = steps.select(F.col("root").alias("up"), F.col("up").alias("top"))
            jumped = stored(steps.join(above, "up", "left").select("root", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved")), "steps")
            steps = jumped.select("root", "up")
            if jumped.where("moved").isEmpty():
                break
        roots = stored(roots.join(steps, "root", "left").select("node", F.coalesce("up", "root").alias("root")), "roots")
        to = lambda end: steps.select(F.col("root").alias(end), F.col("up").alias(f"{end}_up"))
        links = stored(
            links.join(to("a"), "a", "left").join(to("b"), "b", "left")
            .select(F.coalesce("a_up", "a").alias("a"), F.coalesce("b_up", "b").alias("b")).where("a != b").distinct(),
            "links",
        )
    return roots
