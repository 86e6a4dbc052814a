"""Invariants of the lead chain and checks of the physical plans the jobs produce."""

from __future__ import annotations

import pytest

from leadlens import jobs
from leadlens.operators.activation import CONTACT_COLUMNS
from tests.frames import assert_same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Operators allowed to feed a single-partition exchange: they emit one row per group of a
# bounded key (a score histogram, a global aggregate) or at most n rows (a top-k).
BOUNDED_FEEDS = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "Union")


def class_sizes(n):
    c = (55 * (n - 1)) // 100 + 1 if n else 0
    b = (85 * (n - 1)) // 100 + 1 - c if n else 0
    return {"C": c, "B": b, "A": n - c - b}


def test_scores_and_classes(spark, odd_dir):
    scored = jobs.profile_scoring(spark, odd_dir).toPandas()
    for col in ("score_freshness", "score_intent", "score_completeness", "composite_score"):
        assert scored[col].between(0, 100).all(), col
    assert scored["lead_class"].value_counts().to_dict() == {k: v for k, v in class_sizes(len(scored)).items() if v}
    act = jobs.lead_activation(spark, odd_dir).toPandas()
    assert set(act["person_id"]) <= set(scored["person_id"])
    assert act["lead_class"].value_counts().to_dict() == {k: v for k, v in class_sizes(len(act)).items() if v}


def test_no_contact_data_by_default(spark, small_dir):
    for df in (jobs.lead_activation(spark, small_dir), jobs.lead_records(spark, small_dir), jobs.slice_leads(spark, small_dir)):
        assert not set(CONTACT_COLUMNS) & set(df.columns)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = jobs.lead_activation(spark, small_dir).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = jobs.lead_activation(spark, small_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)


PLANNED = ["profile_build", "profile_scoring", "lead_activation", "kpis", "activation_summary", "score_summary",
           "top_leads", "slice_kpis", "fair_no_show_report", "journey_engagement", "weekly_class_history",
           "source_quality_report", "no_show_by_level", "region_scores", "season_retention", "score_drivers"]


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_and_no_unbounded_single_task(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if any(node in line for node in PYTHON_NODES)]
    for i, line in enumerate(plan):
        if "SinglePartition" in line:
            feed = plan[i + 1].strip().lstrip(":+- ").split("(")[0].split(" ")[0]
            assert feed in BOUNDED_FEEDS, (name, plan[i + 1])
