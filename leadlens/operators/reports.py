"""Report sections over the lead tables and the raw fact tables.

Every section is one aggregation that Spark computes with partial (map-side) aggregation; the
fixed-label sections (classes, recency buckets) count all labels in one pass and unpivot the
single result row, so no label table has to be joined. Top-k sections use ``orderBy().limit()``,
which Spark runs as a per-partition top-k followed by a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import LEAD_CLASSES, RECENCY_BUCKETS
from leadlens.functions.dates import week_label, week_start
from leadlens.functions.rounding import hundredths, mean_of_hundredths, rounded_rate
from leadlens.functions.text import strip


def _stack(row: DataFrame, pairs, key_name: str, value_name: str, order_name: str | None = None) -> DataFrame:
    """Unpivot a one-row frame of counts into (key, value) rows, in the given order."""
    exprs = ", ".join(
        (f"{i + 1}, " if order_name else "") + f"'{label}', CAST({col} AS BIGINT)" for i, (label, col) in enumerate(pairs)
    )
    names = ([order_name] if order_name else []) + [key_name, value_name]
    out = row.selectExpr(f"stack({len(pairs)}, {exprs}) AS ({', '.join(names)})")
    if order_name:
        out = out.withColumn(order_name, F.col(order_name).cast("int"))
    return out


def kpis(activation: DataFrame, scored: DataFrame) -> DataFrame:
    """Headline figures in one aggregation over the scored rows and the lead rows together."""
    tagged = scored.select(F.lit(False).alias("_lead"), F.lit(None).cast("string").alias("lead_class"),
                           F.lit(None).cast("double").alias("composite_score"), F.lit(False).alias("no_show"))
    tagged = tagged.unionByName(
        activation.select(F.lit(True).alias("_lead"), "lead_class", "composite_score", F.coalesce("no_show", F.lit(False)).alias("no_show"))
    )
    lead = F.col("_lead")
    return tagged.agg(
        F.count_if(lead).alias("total_leads"),
        *[F.count_if(lead & (F.col("lead_class") == c)).alias(f"class_{c.lower()}") for c in LEAD_CLASSES],
        (F.rint(F.percentile("composite_score", 0.5) * 10.0) / 10.0).alias("score_median"),
        F.count_if(~lead).alias("total_scored"),
        F.count_if(lead & F.col("no_show")).alias("no_shows"),
    )


def class_distribution(activation: DataFrame) -> DataFrame:
    row = activation.agg(*[F.count_if(F.col("lead_class") == c).alias(f"n_{c}") for c in LEAD_CLASSES])
    return _stack(row, [(c, f"n_{c}") for c in LEAD_CLASSES], "lead_class", "leads")


def life_moment_counts(activation: DataFrame) -> DataFrame:
    return (
        activation.where(F.col("life_moment").isNotNull())
        .groupBy("life_moment")
        .agg(F.count(F.lit(1)).alias("leads"))
    )


def region_scores(activation: DataFrame, min_leads: int = 3, k: int = 10) -> DataFrame:
    """Mean score and lead count of the ``k`` regions with most leads, among those with ``min_leads``."""
    return (
        activation.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("leads"), F.sum(hundredths(F.col("composite_score"))).alias("_h"))
        .where(F.col("leads") >= min_leads)
        .select("region", mean_of_hundredths(F.col("_h"), F.col("leads"), 1).alias("mean_score"), "leads")
        .orderBy(F.desc("leads"), F.asc("region"))
        .limit(k)
    )


def recency_counts(activation: DataFrame, unknown_as_oldest: bool = False) -> DataFrame:
    """Leads per recency bucket in bucket order, zeros included."""
    bucket = F.col("recency_bucket")
    if unknown_as_oldest:
        bucket = F.coalesce(bucket, F.lit(RECENCY_BUCKETS[-1][0]))
    row = activation.agg(*[F.count_if(bucket == label).alias(f"b{i}") for i, (label, _, _) in enumerate(RECENCY_BUCKETS)])
    return _stack(row, [(label, f"b{i}") for i, (label, _, _) in enumerate(RECENCY_BUCKETS)], "recency_bucket", "leads", order_name="bucket_order")


def no_show_by_level(staged_registrations: DataFrame, k: int = 8) -> DataFrame:
    """Per registration (not per lead): registrations, no-shows and rate for the top ``k`` levels."""
    level = strip(F.substring_index(F.col("study_level"), ";", 1))
    return (
        staged_registrations.select(level.alias("level"), "showed_up")
        .where(F.col("level").isNotNull() & ~F.col("level").isin("", "nan"))
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(~F.coalesce("showed_up", F.lit(False))).alias("noshow"))
        .select("level", "total", "noshow", rounded_rate(F.col("noshow"), F.col("total")).alias("noshow_rate"))
        .orderBy(F.desc("total"), F.asc("level"))
        .limit(k)
    )


def campaign_click_rate(staged_campaigns: DataFrame, k: int = 6) -> DataFrame:
    """Per service: total sends and unique-click rate, for the ``k`` services with most sends."""
    return (
        staged_campaigns.where(F.col("service").isNotNull())
        .groupBy("service")
        .agg(F.sum("sent").alias("_sent"), F.sum("unique_clicks").alias("_clicks"))
        .where(F.col("_sent") > 0)
        .select(
            "service",
            F.col("_sent").cast("long").alias("sent"),
            rounded_rate(F.col("_clicks"), F.col("_sent")).alias("click_rate"),
        )
        .orderBy(F.desc("sent"), F.asc("service"))
        .limit(k)
    )


def weekly_session_counts(sessions: DataFrame) -> DataFrame:
    """Sessions and ended sessions per Monday-to-Sunday week of ``created_at``, all weeks."""
    return (
        sessions.where(F.col("created_at").isNotNull())
        .groupBy(week_start(F.col("created_at")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("status") == "ended").alias("ended"))
        .select("week_start", week_label(F.col("week_start")).alias("week"), "sessions", "ended")
    )


def weekly_sessions(sessions: DataFrame, n: int = 16) -> DataFrame:
    """The ``n`` latest weeks that have sessions, oldest first."""
    return weekly_session_counts(sessions).orderBy(F.desc("week_start")).limit(n).orderBy("week_start")


def filter_options(activation: DataFrame) -> DataFrame:
    """Dashboard filter values: regions, levels and segments present, plus fixed lists."""
    def present(option: str, col: str, require_text: bool) -> DataFrame:
        cond = F.col(col).isNotNull()
        if require_text:
            cond = cond & (strip(F.col(col)) != "")
        return activation.where(cond).select(F.lit(option).alias("option"), F.col(col).alias("value")).distinct()

    fixed = activation.sparkSession.createDataFrame(
        [("classes", c) for c in LEAD_CLASSES] + [("recency_buckets", b[0]) for b in RECENCY_BUCKETS],
        "option string, value string",
    )
    return (
        present("regions", "region", True)
        .unionByName(present("levels", "level_label", True))
        .unionByName(present("life_moments", "life_moment", False))
        .unionByName(fixed)
    )


def profile_coverage(profiles: DataFrame) -> DataFrame:
    return profiles.agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count("region").alias("with_region"),
        F.count("domaine_etude").alias("with_domain"),
        F.count_if(F.col("no_show")).alias("no_shows"),
        F.count_if(F.col("email_opened")).alias("opened"),
        F.count_if(F.col("email_clicked")).alias("clicked"),
        F.count_if(F.col("chatbot_sessions") > 0).alias("with_chat"),
    ).select(
        "profiles",
        "with_region",
        F.try_divide(F.col("with_region"), F.col("profiles")).alias("region_share"),
        "with_domain",
        F.try_divide(F.col("with_domain"), F.col("profiles")).alias("domain_share"),
        "no_shows", "opened", "clicked", "with_chat",
    )


def score_summary(scored: DataFrame) -> DataFrame:
    """Class counts and the composite-score distribution, with exact interpolated quartiles.

    ``percentile`` keeps a count per distinct value, and a two-decimal score has at most 10,001
    of them, so its state stays small however many rows are aggregated.
    """
    s = F.col("composite_score")
    return scored.agg(
        F.count(F.lit(1)).alias("scored"),
        *[F.count_if(F.col("lead_class") == c).alias(f"class_{c.lower()}") for c in LEAD_CLASSES],
        (F.sum(hundredths(s)) / (F.count(s) * F.lit(100.0))).alias("mean"),
        F.stddev_samp(s).alias("stddev"),
        F.min(s).alias("min"),
        F.percentile(s, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max(s).alias("max"),
    ).select(
        "scored", "class_a", "class_b", "class_c", "mean", "stddev", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max",
    )


def compliance_funnel(scored: DataFrame, activation: DataFrame) -> DataFrame:
    tagged = scored.select(F.lit(False).alias("_lead")).unionByName(activation.select(F.lit(True).alias("_lead")))
    return tagged.agg(F.count_if(~F.col("_lead")).alias("before"), F.count_if(F.col("_lead")).alias("kept")).select(
        "before", "kept", (F.col("before") - F.col("kept")).alias("excluded")
    )


def activation_summary(activation: DataFrame) -> DataFrame:
    """Lead total, and count and share per class, per segment present and for no-shows."""
    totals = activation.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("lead_class") == c).alias(f"c_{c}") for c in LEAD_CLASSES],
        F.count_if(F.col("no_show")).alias("ns"),
    )
    fixed = totals.selectExpr(
        "stack(5, 'total', CAST(NULL AS STRING), n, "
        + ", ".join(f"'class', '{c}', c_{c}" for c in LEAD_CLASSES)
        + ", 'no_show', 'true', ns) AS (dimension, value, leads)",
    )
    segments = (
        activation.where(F.col("life_moment").isNotNull())
        .groupBy(F.col("life_moment").alias("value"))
        .agg(F.count(F.lit(1)).alias("leads"))
        .select(F.lit("life_moment").alias("dimension"), "value", "leads")
    )
    rows = fixed.unionByName(segments)
    # At most ten rows: the total is spread to every row with an un-partitioned window.
    n = F.max(F.when(F.col("dimension") == "total", F.col("leads"))).over(Window.partitionBy())
    return rows.select(
        "dimension", "value", F.col("leads").cast("long").alias("leads"),
        rounded_rate(F.col("leads"), n).alias("share"),
    )


def lead_record_columns(activation: DataFrame):
    """The 20 lead columns as text: nulls blank, flags ``True``/``False``, acquisition source last."""
    from leadlens.operators.activation import ACTIVATION_COLUMNS

    order = [c for c in ACTIVATION_COLUMNS if c != "acquisition_source"] + ["acquisition_source"]
    types = dict(activation.dtypes)
    cols = []
    for c in order:
        v = F.col(c)
        if types[c] == "boolean":
            text = F.when(v, F.lit("True")).when(~v, F.lit("False"))
        else:
            text = v.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(c))
    return cols


def lead_records(activation: DataFrame) -> DataFrame:
    """Every lead as an all-text record, for the dashboard and the report document."""
    return activation.select(*lead_record_columns(activation))


def top_by_score(leads: DataFrame, n: int, columns) -> DataFrame:
    """The ``n`` best rows by composite score, then person id descending, ranked 1..n."""
    order = [F.desc("composite_score"), F.desc("person_id")]
    best = leads.orderBy(*order).limit(n)
    # The window runs over at most n rows, after the distributed top-k.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_leads(activation: DataFrame, n: int = 20) -> DataFrame:
    return top_by_score(activation, n, ["person_id", "lead_class", "composite_score", "life_moment", "region", "no_show"])


def high_intent_feed(activation: DataFrame, n: int = 15) -> DataFrame:
    return top_by_score(
        activation.where(F.col("lead_class") == "A"), n,
        ["person_id", "composite_score", "score_intent", "life_moment", "recency_bucket", "region"],
    )


def no_show_recovery(activation: DataFrame, n: int = 15) -> DataFrame:
    return top_by_score(
        activation.where(F.col("no_show")), n,
        ["person_id", "lead_class", "composite_score", "event_registrations", "email_opened", "chatbot_sessions"],
    )


def class_by_region_level(activation: DataFrame) -> DataFrame:
    return activation.groupBy("region", "level_label", "lead_class").agg(F.count(F.lit(1)).alias("leads"))


def recency_by_class(activation: DataFrame) -> DataFrame:
    return activation.groupBy("lead_class", "recency_bucket").agg(F.count(F.lit(1)).alias("leads"))


def class_migration(scored: DataFrame, activation: DataFrame) -> DataFrame:
    before = scored.select("person_id", F.col("lead_class").alias("scored_class"))
    return activation.select("person_id", F.col("lead_class").alias("activation_class")).join(
        before, "person_id", "left"
    ).select(
        "person_id", "scored_class", "activation_class",
        (~F.col("scored_class").eqNullSafe(F.col("activation_class"))).alias("moved"),
    )


def life_moment_audience(activation: DataFrame, segment: str) -> DataFrame:
    """Consented leads of one life-moment segment, without contact data."""
    return activation.where(F.col("life_moment") == segment).select(
        "person_id", "life_moment", "lead_class", "composite_score", "region", "level_label", "recency_bucket"
    )



def score_drivers(activation: DataFrame) -> DataFrame:
    """Per class A, B and C: leads and the mean freshness, intent, completeness and composite score.

    Means are of two-decimal values summed as exact hundredths, rounded to one decimal with ties
    to even; a class without leads has count 0 and null means. Shows which part of the score
    separates the classes.
    """
    parts = ("score_freshness", "score_intent", "score_completeness", "composite_score")
    sums = activation.groupBy("lead_class").agg(
        F.count(F.lit(1)).alias("leads"), *[F.sum(hundredths(F.col(p))).alias(p) for p in parts]
    )
    classes = activation.sparkSession.createDataFrame([(c,) for c in LEAD_CLASSES], "lead_class string")
    joined = classes.join(F.broadcast(sums.where(F.col("lead_class").isNotNull())), "lead_class", "left")
    n = F.coalesce(F.col("leads"), F.lit(0)).cast("long")
    return joined.select(
        "lead_class", n.alias("leads"),
        *[mean_of_hundredths(F.col(p), n, 1).alias(f"mean_{p.removeprefix('score_')}") for p in parts],
    )
