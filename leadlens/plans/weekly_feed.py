"""The weekly lead feed, recomputed from live signals and resumable week by week.

Each run takes the requested weeks that have no committed output yet. It works out once how the profiles
of contactable accounts change over these weeks and stores that. Then it takes the weeks a few at a time and
oldest first, scores those in one distributed pass (see :mod:`leadlens.plans.history`), writes their
activatable leads and records the weeks in a commit log. A run that stops part way loses
only the pass it was in, and the next run goes on from there, so no week is lost or written
twice. The feed itself is, per week, the best class-A leads by score.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.config import ScoringConfig
from leadlens.operators.compliance import active_ok, consent_ok
from leadlens.plans import history
from leadlens.session import scratch_path, temporary_folders

_LOG = "week string, folder string"
_LEADS = (
    "as_of timestamp_ntz, person_id string, lead_class string, composite_score double, score_intent double, "
    "life_moment string, recency_bucket string, region string, week string"
)


def _week(date) -> str:
    return date.strftime("%Y-%m-%d")


class WeeklyFeed:
    def __init__(self, spark: SparkSession, feed_dir: str, feed_size: int = 15, weeks_per_pass: int = 8):
        self.spark = spark
        self.dir = feed_dir.rstrip("/")
        self.feed_size = feed_size
        self.weeks_per_pass = weeks_per_pass

    def committed(self) -> dict:
        """The folder that holds each finished week."""
        try:
            rows = self.spark.read.schema(_LOG).json(f"{self.dir}/_commits").collect()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        return {r.week: r.folder for r in rows}

    def run(self, model, dates: list, cfg: ScoringConfig | None = None) -> list:
        """Compute and commit every requested week not yet committed; returns the weeks done."""
        done = self.committed()
        pending = sorted(d for d in dates if _week(d) not in done)
        if not pending:
            return pending
        cfg = cfg or model.cfg
        with temporary_folders(self.spark):
            states = self._store_states(model, pending, cfg)
            for at in range(0, len(pending), self.weeks_per_pass):
                weeks = pending[at : at + self.weeks_per_pass]
                self._compute(history.profiles_at(states, pending, at, at + len(weeks)), weeks, cfg)
        return pending

    def _store_states(self, model, dates: list, cfg: ScoringConfig) -> DataFrame:
        """The states of all profiles whose account may be contacted; only the age rule depends on the week."""
        states = history.profile_states(model.registrations, model.messages, model.sessions, model.accounts, dates)
        path = scratch_path(self.spark, "weekly_states")
        states.where(consent_ok() & active_ok(cfg)).write.parquet(path)
        return self.spark.read.parquet(path)

    def _compute(self, profiles: DataFrame, dates: list, cfg: ScoringConfig) -> None:
        columns = [c.split()[0] for c in _LEADS.split(", ")]
        leads = history.leads_by_date(profiles, cfg, columns[1:-1]).withColumn("week", F.date_format("as_of", "yyyy-MM-dd"))
        folder = f"{self.dir}/run-{uuid.uuid4().hex[:8]}"
        leads.select(*columns).write.partitionBy("week").parquet(folder)
        log = self.spark.createDataFrame([(_week(d), folder) for d in dates], _LOG)
        log.coalesce(1).write.mode("append").json(f"{self.dir}/_commits")

    def leads(self) -> DataFrame:
        """The committed weekly leads, one ``as_of`` per week; a week may have none."""
        out = self.spark.createDataFrame([], _LEADS)
        for folder in sorted(set(self.committed().values())):
            # The schema is given, as a folder of weeks without leads holds no file.
            out = out.unionByName(self.spark.read.schema(_LEADS).parquet(folder))
        return out.drop("week")

    def feed(self) -> DataFrame:
        """Per week, the ``feed_size`` best class-A leads, ranked by score then key descending.

        The ``row_number() <= n`` filter lets Spark apply the group limit before the shuffle.
        """
        order = Window.partitionBy("as_of").orderBy(F.desc("composite_score"), F.desc("person_id"))
        ranked = self.leads().where(F.col("lead_class") == "A").withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= self.feed_size).select(
            "as_of", F.col("rank").cast("int").alias("rank"), "person_id", "composite_score", "score_intent",
            "life_moment", "recency_bucket", "region",
        )
