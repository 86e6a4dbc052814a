"""DuckDB statements of the query results, keyed by job name.

Each statement reads the raw source tables registered as views under their own names and
states the result independently of the Spark code. Jobs with parameters are stated with their
defaults and the default clock.
"""

from __future__ import annotations

from leadlens.sql import with_lead_tables, with_macros

# Rounding to one decimal with ties to even, applied on x * 10.
_R1 = "round_even(({x}) * 10, 0) / 10"


def _r1(expr: str) -> str:
    return _R1.format(x=expr)


def _chain(final_select: str) -> str:
    return with_lead_tables(final_select)


STATEMENTS = {
    "profile_scoring": "SELECT * FROM scored",
    "lead_activation": "SELECT * FROM activation",
    "kpis": f"""
        SELECT count(*)::BIGINT AS total_leads,
               count_if(lead_class = 'A')::BIGINT AS class_a,
               count_if(lead_class = 'B')::BIGINT AS class_b,
               count_if(lead_class = 'C')::BIGINT AS class_c,
               {_r1('median(composite_score)')} AS score_median,
               (SELECT count(*) FROM scored)::BIGINT AS total_scored,
               count_if(no_show)::BIGINT AS no_shows
        FROM activation""",
    "class_distribution": """
        SELECT c.lead_class, count(a.person_id)::BIGINT AS leads
        FROM (VALUES ('A'), ('B'), ('C')) c(lead_class)
        LEFT JOIN activation a ON a.lead_class = c.lead_class
        GROUP BY c.lead_class""",
    "life_moment_counts": "SELECT life_moment, count(*)::BIGINT AS leads FROM activation GROUP BY life_moment",
    "region_scores": f"""
        SELECT region, {_r1('avg(composite_score)')} AS mean_score, count(*)::BIGINT AS leads
        FROM activation WHERE region IS NOT NULL GROUP BY region HAVING count(*) >= 3
        ORDER BY leads DESC, region LIMIT 10""",
    "recency_counts": """
        SELECT b.bucket_order::INTEGER AS bucket_order, b.recency_bucket, count(a.person_id)::BIGINT AS leads
        FROM (VALUES (1, '0-7d'), (2, '8-30d'), (3, '31-90d'), (4, '91-365d'), (5, '365d+')) b(bucket_order, recency_bucket)
        LEFT JOIN activation a ON a.recency_bucket = b.recency_bucket
        GROUP BY 1, 2""",
    "no_show_by_level": f"""
        SELECT level, count(*)::BIGINT AS total, count_if(NOT showed_up)::BIGINT AS noshow,
               {_r1('100.0 * count_if(NOT showed_up) / count(*)')} AS noshow_rate
        FROM (SELECT strip(split_part(study_level, ';', 1)) AS level, showed_up FROM staged_registrations)
        WHERE level IS NOT NULL AND level NOT IN ('', 'nan')
        GROUP BY level ORDER BY total DESC, level LIMIT 8""",
    "journey_engagement": f"""
        SELECT journey_id, min(journey_name) AS journey_name, count(*)::BIGINT AS messages,
               count(DISTINCT person_id)::BIGINT AS persons,
               count_if(opened)::BIGINT AS opened, count_if(clicked)::BIGINT AS clicked,
               {_r1('100.0 * count_if(opened) / count(*)')} AS open_rate,
               {_r1('100.0 * count_if(clicked) / count(*)')} AS click_rate
        FROM staged_messages GROUP BY journey_id""",
    "fair_attendance": f"""
        SELECT city, season, count(*)::BIGINT AS registrations, count_if(showed_up)::BIGINT AS attended,
               count(DISTINCT person_id)::BIGINT AS registrants,
               {_r1('100.0 * count_if(showed_up) / count(*)')} AS attendance_rate
        FROM staged_registrations GROUP BY city, season""",
    "cross_season_registrants": """
        SELECT person_id, count_if(season = '24/25')::BIGINT AS registrations_2425,
               count_if(season = '25/26')::BIGINT AS registrations_2526
        FROM staged_registrations WHERE person_id IS NOT NULL GROUP BY person_id
        HAVING count_if(season = '24/25') > 0 AND count_if(season = '25/26') > 0""",
    "fair_no_show_report": f"""
        SELECT r.event_id, min(r.fair_code) AS fair_code, min(r.city) AS city, min(r.season) AS season,
               count(*)::BIGINT AS registrations, count_if(NOT r.showed_up)::BIGINT AS no_shows,
               {_r1('100.0 * count_if(NOT r.showed_up) / count(*)')} AS no_show_rate,
               count(DISTINCT CASE WHEN NOT r.showed_up AND a.person_id IS NOT NULL THEN r.person_id END)::BIGINT AS no_shows_contactable
        FROM staged_registrations r LEFT JOIN (SELECT person_id FROM activation) a ON a.person_id = r.person_id
        GROUP BY r.event_id""",
    "top_leads": """
        SELECT (row_number() OVER (ORDER BY composite_score DESC, person_id DESC))::INTEGER AS rank,
               person_id, lead_class, composite_score, life_moment, region, no_show
        FROM activation ORDER BY rank LIMIT 20""",
    "high_intent_feed": """
        SELECT (row_number() OVER (ORDER BY composite_score DESC, person_id DESC))::INTEGER AS rank,
               person_id, composite_score, score_intent, life_moment, recency_bucket, region
        FROM activation WHERE lead_class = 'A' ORDER BY rank LIMIT 15""",
    "no_show_recovery": """
        SELECT (row_number() OVER (ORDER BY composite_score DESC, person_id DESC))::INTEGER AS rank,
               person_id, lead_class, composite_score, event_registrations, email_opened, chatbot_sessions
        FROM activation WHERE no_show ORDER BY rank LIMIT 15""",
    "class_by_region_level": """
        SELECT region, level_label, lead_class, count(*)::BIGINT AS leads
        FROM activation GROUP BY region, level_label, lead_class""",
    "recency_by_class": """
        SELECT lead_class, recency_bucket, count(*)::BIGINT AS leads FROM activation GROUP BY lead_class, recency_bucket""",
    "class_migration": """
        SELECT a.person_id, s.lead_class AS scored_class, a.lead_class AS activation_class,
               s.lead_class <> a.lead_class AS moved
        FROM activation a JOIN scored s ON s.person_id = a.person_id""",
    "compliance_audit": """
        SELECT person_id, consent_ok, adult_ok, active_ok, consent_ok AND adult_ok AND active_ok AS compliant
        FROM (
            SELECT person_id, coalesce(optin_commercial, false) AS consent_ok,
                   (birth(birth_date) IS NULL OR days_to(birth(birth_date), TIMESTAMP '2026-07-01 00:00:00') >= 6575) AS adult_ok,
                   (account_status IS NULL OR regexp_replace(account_status, '^\\s+|\\s+$', '', 'g') IN ('', 'Toujours inscrit')) AS active_ok
            FROM scored)""",
    "profile_coverage": """
        SELECT count(*)::BIGINT AS profiles, count(region)::BIGINT AS with_region,
               CASE WHEN count(*) > 0 THEN count(region) / count(*) END AS region_share,
               count(domaine_etude)::BIGINT AS with_domain,
               CASE WHEN count(*) > 0 THEN count(domaine_etude) / count(*) END AS domain_share,
               count_if(no_show)::BIGINT AS no_shows, count_if(email_opened)::BIGINT AS opened,
               count_if(email_clicked)::BIGINT AS clicked, count_if(chatbot_sessions > 0)::BIGINT AS with_chat
        FROM profiles""",
    "registration_rollup": "SELECT * FROM registration_rollup",
    "message_rollup": "SELECT * FROM message_rollup",
    "session_rollup": "SELECT * FROM session_rollup",
}

STATEMENTS.update({
    "stage_campaigns": """
        SELECT journey_id, journey_name, message_date, service, season,
               num_or_zero(sent) AS sent,
               num_or_zero(unique_clicks) AS unique_clicks
        FROM (SELECT DISTINCT * FROM campaigns)""",
    "compliance_funnel": """
        SELECT (SELECT count(*) FROM scored)::BIGINT AS before, (SELECT count(*) FROM activation)::BIGINT AS kept,
               ((SELECT count(*) FROM scored) - (SELECT count(*) FROM activation))::BIGINT AS excluded""",
    "activation_summary": f"""
        SELECT dimension, value, leads::BIGINT AS leads,
               CASE WHEN n.n > 0 THEN {_r1('100.0 * leads / n.n')} END AS share
        FROM (
            SELECT 'total' AS dimension, NULL::VARCHAR AS value, count(*) AS leads FROM activation
            UNION ALL
            SELECT 'class', c.v, count(a.person_id) FROM (VALUES ('A'), ('B'), ('C')) c(v)
                LEFT JOIN activation a ON a.lead_class = c.v GROUP BY c.v
            UNION ALL
            SELECT 'life_moment', life_moment, count(*) FROM activation GROUP BY life_moment
            UNION ALL
            SELECT 'no_show', 'true', count_if(no_show) FROM activation
        ) counted, (SELECT count(*) AS n FROM activation) n""",
    "filter_options": """
        SELECT DISTINCT 'regions' AS option, region AS value FROM activation
            WHERE region IS NOT NULL AND strip(region) <> ''
        UNION ALL SELECT DISTINCT 'levels', level_label FROM activation
            WHERE level_label IS NOT NULL AND strip(level_label) <> ''
        UNION ALL SELECT DISTINCT 'life_moments', life_moment FROM activation WHERE life_moment IS NOT NULL
        UNION ALL SELECT 'classes', v FROM (VALUES ('A'), ('B'), ('C')) t(v)
        UNION ALL SELECT 'recency_buckets', v FROM (VALUES ('0-7d'), ('8-30d'), ('31-90d'), ('91-365d'), ('365d+')) t(v)""",
    "life_moment_audience": """
        SELECT person_id, life_moment, lead_class, composite_score, region, level_label, recency_bucket
        FROM activation WHERE life_moment = 'financial_entry'""",
    "fair_no_show_leads": """
        SELECT DISTINCT r.event_id, a.person_id, a.life_moment, a.lead_class, a.composite_score,
               a.email_opened AS opened_email, a.chatbot_sessions > 0 AS chatted,
               a.email_opened OR a.chatbot_sessions > 0 AS reengageable
        FROM staged_registrations r JOIN activation a ON a.person_id = r.person_id
        WHERE NOT r.showed_up""",
    "fair_no_show_segments": """
        SELECT event_id, life_moment, count(*)::BIGINT AS leads, count_if(reengageable)::BIGINT AS reengageable
        FROM (SELECT DISTINCT r.event_id, a.person_id, a.life_moment,
                     a.email_opened OR a.chatbot_sessions > 0 AS reengageable
              FROM staged_registrations r JOIN activation a ON a.person_id = r.person_id
              WHERE NOT r.showed_up)
        GROUP BY event_id, life_moment""",
    "slice_kpis_by_region": f"""
        SELECT region, count(*)::BIGINT AS leads, count_if(lead_class = 'A')::BIGINT AS class_a,
               floor(100.0 * count_if(lead_class = 'A') / count(*) + 0.5)::BIGINT AS class_a_pct,
               count_if(no_show)::BIGINT AS no_shows,
               floor(100.0 * count_if(no_show) / count(*) + 0.5)::BIGINT AS no_show_pct,
               {_r1('avg(composite_score)')} AS mean_score
        FROM activation WHERE region IS NOT NULL AND strip(region) <> '' GROUP BY region""",
    "campaign_reconciliation": """
        SELECT coalesce(c.journey_id, m.journey_id) AS journey_id, coalesce(c.campaign_sent, 0.0) AS campaign_sent,
               coalesce(m.message_rows, 0)::BIGINT AS message_rows,
               coalesce(c.campaign_sent, 0.0) - coalesce(m.message_rows, 0) AS gap
        FROM (SELECT journey_id, sum(num_or_zero(sent)) AS campaign_sent
              FROM (SELECT DISTINCT * FROM campaigns) GROUP BY journey_id) c
        FULL JOIN (SELECT journey_id, count(*) AS message_rows FROM staged_messages GROUP BY journey_id) m
            ON c.journey_id = m.journey_id""",
    "campaign_click_rate": f"""
        SELECT service, sent::BIGINT AS sent, {_r1('100.0 * clicks / sent')} AS click_rate
        FROM (
            SELECT service,
                   sum(num_or_zero(sent)) AS sent,
                   sum(num_or_zero(unique_clicks)) AS clicks
            FROM (SELECT DISTINCT * FROM campaigns) WHERE service IS NOT NULL GROUP BY service
        ) WHERE sent > 0 ORDER BY sent DESC, service LIMIT 6""",
})

STATEMENTS.update({
    "stage_people": """
        SELECT person_id, account_created_at, birth_date, email, phone, region, acquisition_source,
               level_id, profile_id, domain_id, track_id, optin_commercial, optin_newsletter, optin_finance,
               optin_housing, optin_coaching, optin_health, account_status
        FROM staged_people""",
    "stage_registrations": "SELECT * FROM staged_registrations",
    "stage_messages": """
        SELECT message_id, person_id, journey_id, service, sent_at, season, opened, clicked, unsubscribed
        FROM staged_messages""",
    "stage_sessions": "SELECT * FROM staged_sessions",
    "dimension_lookup": "SELECT * FROM lookup",
    "decode_dimensions": "SELECT person_id, study_level, profile, domaine_etude, serie FROM accounts",
    "profile_build": "SELECT * FROM profiles",
    "person_key_map": """
        SELECT raw_key, nkey(raw_key) AS person_key,
               nkey(raw_key) IS NOT NULL AND nkey(raw_key) IN (SELECT person_id FROM staged_people) AS has_account
        FROM (SELECT CAST(person_id AS VARCHAR) AS raw_key FROM people
              UNION SELECT person_id FROM registrations
              UNION SELECT person_id FROM messages
              UNION SELECT person_id FROM sessions)
        WHERE raw_key IS NOT NULL""",
    "source_quality_report": """
        SELECT 'people' AS table_name, 'repeated_key' AS issue,
               ((SELECT count(*) FROM people WHERE nkey(person_id) IS NOT NULL)
                - (SELECT count(DISTINCT nkey(person_id)) FROM people))::BIGINT AS rows
        UNION ALL SELECT 'people', 'bad_birth_date',
               (SELECT count(*) FROM people WHERE birth_date IS NOT NULL AND strip(birth_date) <> '' AND birth(birth_date) IS NULL)
        UNION ALL SELECT 'registrations', 'null_key', (SELECT count(*) FROM registrations WHERE nkey(person_id) IS NULL)
        UNION ALL SELECT 'registrations', 'repeated_row',
               (SELECT count(*) - count(DISTINCT registration_id) FROM registrations)
        UNION ALL SELECT 'registrations', 'unknown_account',
               (SELECT count(*) FROM registrations WHERE nkey(person_id) IS NOT NULL
                  AND nkey(person_id) NOT IN (SELECT person_id FROM staged_people))
        UNION ALL SELECT 'messages', 'null_key', (SELECT count(*) FROM messages WHERE nkey(person_id) IS NULL)
        UNION ALL SELECT 'messages', 'repeated_row', (SELECT count(*) - count(DISTINCT message_id) FROM messages)
        UNION ALL SELECT 'messages', 'unknown_account',
               (SELECT count(*) FROM messages WHERE nkey(person_id) IS NOT NULL
                  AND nkey(person_id) NOT IN (SELECT person_id FROM staged_people))
        UNION ALL SELECT 'sessions', 'null_key', (SELECT count(*) FROM sessions WHERE nkey(person_id) IS NULL)
        UNION ALL SELECT 'sessions', 'unknown_account',
               (SELECT count(*) FROM sessions WHERE nkey(person_id) IS NOT NULL
                  AND nkey(person_id) NOT IN (SELECT person_id FROM staged_people))
        UNION ALL SELECT 'campaigns', 'repeated_row',
               (SELECT count(*) FROM campaigns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaigns))
        UNION ALL SELECT 'campaigns', 'junk_sent',
               (SELECT count(*) FROM campaigns
                WHERE sent IS NULL OR NOT regexp_matches(strip(sent), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'))""",
})

STATEMENTS.update({
    "score_drivers": """
        SELECT c.lead_class, count(a.person_id)::BIGINT AS leads,
               round_even(sum(round_even(a.score_freshness * 100, 0)) * 10 / (count(a.person_id) * 100.0), 0) / 10 AS mean_freshness,
               round_even(sum(round_even(a.score_intent * 100, 0)) * 10 / (count(a.person_id) * 100.0), 0) / 10 AS mean_intent,
               round_even(sum(round_even(a.score_completeness * 100, 0)) * 10 / (count(a.person_id) * 100.0), 0) / 10 AS mean_completeness,
               round_even(sum(round_even(a.composite_score * 100, 0)) * 10 / (count(a.person_id) * 100.0), 0) / 10 AS mean_composite_score
        FROM (VALUES ('A'), ('B'), ('C')) c(lead_class) LEFT JOIN activation a ON a.lead_class = c.lead_class
        GROUP BY c.lead_class""",
    "season_retention": f"""
        SELECT c.city, count(*)::BIGINT AS registrants, count(l.person_id)::BIGINT AS returned,
               count(*) FILTER (WHERE l.attended)::BIGINT AS attended_again,
               {_r1('100.0 * count(l.person_id) / count(*)')} AS return_rate
        FROM (SELECT DISTINCT city, person_id FROM staged_registrations WHERE person_id IS NOT NULL AND season = '24/25') c
        LEFT JOIN (SELECT person_id, bool_or(showed_up) AS attended FROM staged_registrations
                   WHERE person_id IS NOT NULL AND season = '25/26' GROUP BY person_id) l ON l.person_id = c.person_id
        GROUP BY c.city""",
})

_NO_SHOW_BY_LEVEL = STATEMENTS["no_show_by_level"]

_SOURCE_TABLES = ("people", "registrations", "messages", "sessions", "campaigns",
                  "dim_level", "dim_profile", "dim_domain", "dim_track")

STATEMENTS.update({
    "score_summary": """
        SELECT count(*)::BIGINT AS scored, count_if(lead_class = 'A')::BIGINT AS class_a,
               count_if(lead_class = 'B')::BIGINT AS class_b, count_if(lead_class = 'C')::BIGINT AS class_c,
               avg(composite_score) AS mean, stddev_samp(composite_score) AS stddev, min(composite_score) AS min,
               quantile_cont(composite_score, 0.25) AS q25, quantile_cont(composite_score, 0.5) AS median,
               quantile_cont(composite_score, 0.75) AS q75, max(composite_score) AS max
        FROM scored""",
    "lead_records": """
        SELECT coalesce(person_id, '') AS person_id, coalesce(lead_class, '') AS lead_class,
               coalesce(CAST(composite_score AS VARCHAR), '') AS composite_score,
               coalesce(CAST(score_freshness AS VARCHAR), '') AS score_freshness,
               coalesce(CAST(score_intent AS VARCHAR), '') AS score_intent,
               coalesce(CAST(score_completeness AS VARCHAR), '') AS score_completeness,
               coalesce(life_moment, '') AS life_moment, coalesce(recency_bucket, '') AS recency_bucket,
               coalesce(level_label, '') AS level_label, coalesce(field_interest, '') AS field_interest,
               coalesce(city, '') AS city, coalesce(region, '') AS region,
               coalesce(CAST(estimated_age AS VARCHAR), '') AS estimated_age,
               CASE WHEN no_show THEN 'True' WHEN NOT no_show THEN 'False' ELSE '' END AS no_show,
               coalesce(CAST(event_registrations AS VARCHAR), '') AS event_registrations,
               coalesce(CAST(events_attended AS VARCHAR), '') AS events_attended,
               coalesce(CAST(chatbot_sessions AS VARCHAR), '') AS chatbot_sessions,
               CASE WHEN email_opened THEN 'True' WHEN NOT email_opened THEN 'False' ELSE '' END AS email_opened,
               CASE WHEN email_clicked THEN 'True' WHEN NOT email_clicked THEN 'False' ELSE '' END AS email_clicked,
               coalesce(acquisition_source, '') AS acquisition_source
        FROM activation""",
})

# Exports return what they wrote, read back; streams end equal to their batch results.
STATEMENTS.update({
    "activation_export": STATEMENTS["lead_activation"],
    "activation_readback": STATEMENTS["lead_activation"],
    "scored_export": "SELECT * EXCLUDE (email, phone, birth_date) FROM scored",
    "selection_export": """
        SELECT person_id, lead_class, composite_score, score_freshness, score_intent, score_completeness,
               region, level_label, recency_bucket, no_show, life_moment
        FROM activation""",
    "people_dedup_merge": "SELECT person_id, account_status, optin_commercial, region, birth_date FROM staged_people",
    "registration_stream_rollup": STATEMENTS["registration_rollup"],
    "message_stream_rollup": STATEMENTS["message_rollup"],
    "fair_attendance_stream": STATEMENTS["fair_attendance"],
    "profile_upsert_stream": """
        SELECT person_id, event_registrations, no_show, emails_received, chatbot_sessions, last_interaction, level_label
        FROM profiles""",
})

# Statements over the raw tables alone: sample hash h(x) = first eight hex digits of MD5(x).
PLAIN_EXTRA = {
    "hash_sample": "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST({rec} AS VARCHAR) AS record_key, nkey(person_id) AS person_key FROM {t} "
        f"WHERE nkey(person_id) IS NOT NULL AND h(nkey(person_id)) % 100 < 30"
        for t, rec in (("people", "person_id"), ("registrations", "registration_id"),
                       ("messages", "message_id"), ("sessions", "session_id"))
    ),
    "session_weekly_stream": """
        SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start,
               strftime(date_trunc('week', created_at), '%Y-%m-%d') || '/'
                   || strftime(date_trunc('week', created_at) + INTERVAL 6 DAY, '%Y-%m-%d') AS week,
               count(*)::BIGINT AS sessions, count(*) FILTER (WHERE status = 'ended')::BIGINT AS ended
        FROM sessions WHERE created_at IS NOT NULL GROUP BY 1, 2""",
    "sessions_csv_scan": """
        SELECT session_id, nulled(person_id) AS person_id, nulled(status) AS status, created_at, last_message_at,
               input_tokens, output_tokens, nulled(feedback) AS feedback
        FROM sessions""",
    "load_tables": "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS row_count, "
        f"[]::VARCHAR[] AS missing_columns, TRUE AS ok"
        for t in _SOURCE_TABLES
    ),
    "snapshot_extract": """
        SELECT table_name, record_key FROM (
            SELECT 'registrations' AS table_name, registration_id AS record_key,
                   row_number() OVER (ORDER BY h(registration_id), registration_id) AS n
            FROM registrations WHERE person_id IS NOT NULL AND h(registration_id) % 100 < 30
            UNION ALL
            SELECT 'people', person_id, row_number() OVER (ORDER BY h(person_id), person_id)
            FROM people WHERE h(person_id) % 100 < 30
            UNION ALL
            SELECT 'messages', message_id, row_number() OVER (ORDER BY h(message_id), message_id)
            FROM messages WHERE season = '25/26' AND h(message_id) % 100 < 40
            UNION ALL
            SELECT 'sessions', session_id, row_number() OVER (ORDER BY session_id) FROM sessions
        ) WHERE n <= 10000
        UNION ALL
        SELECT 'campaigns', CAST(journey_id AS VARCHAR) FROM campaigns WHERE season = '25/26'""",
}


def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def slice_where(lead_class=None, region=None, level=None, recency=None, no_show=None) -> str:
    """The SQL condition of a dashboard slice: every set filter equals the row's value."""
    parts = ["TRUE"]
    for col, value in (("lead_class", lead_class), ("region", region), ("level_label", level), ("recency_bucket", recency)):
        if value is not None:
            parts.append(f"{col} = {_text(value)}")
    if no_show is not None:
        parts.append(f"no_show = {'TRUE' if no_show else 'FALSE'}")
    return " AND ".join(parts)


def slice_statements(lead_class=None, region=None, level=None, recency=None, no_show=None) -> dict:
    """Final selects of the slice queries for one set of filters, over the lead chain."""
    w = slice_where(lead_class, region, level, recency, no_show)
    filtered = any(v is not None for v in (lead_class, region, level, recency, no_show))
    sl = f"(SELECT * FROM activation WHERE {w})"
    min_leads, k = (2, 8) if filtered else (3, 10)
    # A filtered slice counts an unknown recency as the oldest bucket; the unfiltered one leaves it out.
    bucket = "coalesce(recency_bucket, '365d+')" if filtered else "recency_bucket"
    return {
        "slice_no_show_by_level": (f"""
            SELECT level_label AS level, count(*)::BIGINT AS total, count(*) FILTER (WHERE no_show)::BIGINT AS noshow,
                   {_r1('100.0 * count(*) FILTER (WHERE no_show) / count(*)')} AS noshow_rate
            FROM {sl} WHERE level_label IS NOT NULL AND level_label <> ''
            GROUP BY level_label ORDER BY total DESC, level LIMIT 8""" if filtered else _NO_SHOW_BY_LEVEL),
        "slice_leads": f"SELECT person_id, lead_class, composite_score, region, level_label, recency_bucket, no_show, life_moment FROM {sl}",
        "slice_classes": f"""
            SELECT c.lead_class, count(s.person_id)::BIGINT AS leads
            FROM (VALUES ('A'), ('B'), ('C')) c(lead_class) LEFT JOIN {sl} s ON s.lead_class = c.lead_class
            GROUP BY c.lead_class""",
        "slice_life_moments": f"""
            SELECT CASE WHEN life_moment IS NULL OR life_moment = '' THEN 'undifferentiated' ELSE life_moment END AS life_moment,
                   count(*)::BIGINT AS leads
            FROM {sl} GROUP BY 1""",
        "slice_region_scores": f"""
            SELECT region, {_r1('avg(composite_score)')} AS mean_score, count(*)::BIGINT AS leads
            FROM {sl} WHERE region IS NOT NULL GROUP BY region HAVING count(*) >= {min_leads}
            ORDER BY leads DESC, region LIMIT {k}""",
        "slice_recency": f"""
            SELECT b.bucket_order::INTEGER AS bucket_order, b.recency_bucket, count(s.person_id)::BIGINT AS leads
            FROM (VALUES (1, '0-7d'), (2, '8-30d'), (3, '31-90d'), (4, '91-365d'), (5, '365d+')) b(bucket_order, recency_bucket)
            LEFT JOIN (SELECT person_id, {bucket} AS b FROM {sl}) s ON s.b = b.recency_bucket
            GROUP BY 1, 2""",
        "slice_top_region": f"""
            SELECT region, count(*)::BIGINT AS leads, {_r1('avg(composite_score)')} AS mean_score
            FROM {sl} WHERE region IS NOT NULL AND strip(region) <> ''
            GROUP BY region ORDER BY leads DESC, region LIMIT 1""",
        "slice_top_level": f"""
            SELECT level_label, count(*)::BIGINT AS leads, count_if(no_show)::BIGINT AS no_shows,
                   floor(100.0 * count_if(no_show) / count(*) + 0.5)::BIGINT AS no_show_pct
            FROM {sl} WHERE level_label IS NOT NULL AND strip(level_label) <> ''
            GROUP BY level_label ORDER BY leads DESC, level_label LIMIT 1""",
        "slice_kpis": f"""
            SELECT count(*)::BIGINT AS slice_leads, count(*) FILTER (WHERE lead_class = 'A')::BIGINT AS class_a,
                   CASE WHEN count(*) > 0 THEN floor(100.0 * count(*) FILTER (WHERE lead_class = 'A') / count(*) + 0.5) ELSE 0 END::BIGINT AS class_a_pct,
                   count(*) FILTER (WHERE no_show)::BIGINT AS no_shows,
                   CASE WHEN count(*) > 0 THEN floor(100.0 * count(*) FILTER (WHERE no_show) / count(*) + 0.5) ELSE 0 END::BIGINT AS no_show_pct,
                   {_r1('avg(composite_score)')} AS mean_score,
                   (SELECT count(*) FROM activation)::BIGINT AS total_leads,
                   (SELECT {_r1('median(composite_score)')} FROM activation) AS score_median
            FROM {sl}""",
    }


# Consent of each person at each export.
_CONSENTS = """(
            SELECT nkey(person_id) AS person_id, exported_at, min(acquisition_source) AS source,
                   bool_and(coalesce(lower(strip(optin_commercial)) = 'true', false)) AS consent
            FROM account_exports WHERE nkey(person_id) IS NOT NULL GROUP BY 1, 2)"""

# First day on which each account was sent a message of each journey.
_SENDS = """(
            SELECT journey_id, person_id, CAST(min(sent_at) AS DATE) AS day FROM staged_messages
            WHERE sent_at IS NOT NULL AND person_id IN (SELECT person_id FROM staged_people) GROUP BY journey_id, person_id)"""

CONSENT_AND_OUTCOMES = {
    "consent_history": f"""
        SELECT person_id, valid_from, lead(valid_from) OVER (PARTITION BY person_id ORDER BY valid_from) AS valid_to, consent, exports
        FROM (
            SELECT person_id, consent, min(exported_at) AS valid_from, count(*)::BIGINT AS exports
            FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY exported_at)
                            - row_number() OVER (PARTITION BY person_id, consent ORDER BY exported_at) AS island FROM {_CONSENTS})
            GROUP BY person_id, consent, island)""",
    "consent_drift": f"""
        SELECT source AS acquisition_source, count(*)::BIGINT AS accounts, count_if(low <> high)::BIGINT AS drifted,
               count_if(low <> high AND NOT consent)::BIGINT AS withdrawn, count_if(low <> high AND consent)::BIGINT AS granted
        FROM (SELECT *, min(consent) OVER p AS low, max(consent) OVER p AS high, max(exported_at) OVER p AS last_at
              FROM {_CONSENTS} WINDOW p AS (PARTITION BY person_id))
        WHERE exported_at = last_at GROUP BY source""",
    "send_consent_audit": f"""
        SELECT m.message_id, m.person_id, m.journey_id, m.service, m.sent_at, c.exported_at AS consent_at,
               CASE WHEN c.exported_at IS NULL THEN 'unknown' WHEN c.consent THEN 'granted' ELSE 'refused' END AS consent
        FROM staged_messages m LEFT JOIN LATERAL (
            SELECT exported_at, consent FROM {_CONSENTS} e WHERE e.person_id = m.person_id AND e.exported_at <= m.sent_at
            ORDER BY exported_at DESC LIMIT 1) c ON true""",
    "person_erasure": " UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, count(*)::BIGINT AS rows_before, count_if(gone)::BIGINT AS rows_erased, count_if(NOT gone)::BIGINT AS rows_kept
        FROM (SELECT coalesce(nkey(person_id) IN (SELECT person_id FROM staged_people WHERE strip(account_status) = 'Compte fermé'), false) AS gone FROM {name})"""
        for name in ("people", "account_exports", "registrations", "messages", "sessions")),
    # Every account is compared with every window of a journey it never received.
    "journey_registration_lift": """
        SELECT journey_id, count(*)::BIGINT AS recipients, count_if(own)::BIGINT AS registered,
               100.0 * count_if(own) / count(*) AS recipient_rate, avg(others) AS others_rate, 100.0 * count_if(own) / count(*) - avg(others) AS lift
        FROM (
            SELECT s.journey_id, s.person_id, bool_or(a.person_id = s.person_id AND a.signups) AS own,
                   100.0 * count_if(a.signups AND NOT a.received) / nullif(count_if(NOT a.received), 0) AS others
            FROM {sends} s JOIN (
                SELECT w.journey_id, w.day, p.person_id,
                       EXISTS (SELECT 1 FROM {sends} x WHERE x.journey_id = w.journey_id AND x.person_id = p.person_id) AS received,
                       EXISTS (SELECT 1 FROM staged_registrations r WHERE r.person_id = p.person_id
                               AND CAST(r.registered_at AS DATE) > w.day AND CAST(r.registered_at AS DATE) <= w.day + 30) AS signups
                FROM (SELECT DISTINCT journey_id, day FROM {sends}) w CROSS JOIN staged_people p) a ON a.journey_id = s.journey_id AND a.day = s.day
            GROUP BY s.journey_id, s.person_id)
        GROUP BY journey_id""".replace("{sends}", _SENDS),
}


ENGAGEMENT_AND_DELIVERY = {
    "contact_pressure": """
        SELECT pressure, count(*)::BIGINT AS messages, count(DISTINCT person_id)::BIGINT AS persons, count_if(opened)::BIGINT AS opened,
               count_if(unsubscribed)::BIGINT AS unsubscribed, 100.0 * count_if(opened) / count(*) AS open_rate, 100.0 * count_if(unsubscribed) / count(*) AS unsubscribe_rate
        FROM (
            SELECT *, least(20, count(*) OVER (PARTITION BY person_id ORDER BY sent_at RANGE BETWEEN INTERVAL '604799999999 microseconds' PRECEDING AND CURRENT ROW))::BIGINT AS pressure
            FROM staged_messages WHERE person_id IS NOT NULL AND sent_at IS NOT NULL)
        GROUP BY pressure""",
    "no_show_return": """
        SELECT day, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY day) AS still_away
        FROM (
            SELECT day, sum(count(*)) OVER (ORDER BY day DESC)::BIGINT AS at_risk, count(back)::BIGINT AS returned
            FROM (
                SELECT back, date_diff('day', fair, coalesce(back, DATE '2026-07-01'))::BIGINT AS day
                FROM (
                    SELECT n.person_id, n.event_id, f.fair, min(a.day) AS back
                    FROM (SELECT person_id, event_id FROM staged_registrations WHERE person_id IS NOT NULL GROUP BY ALL HAVING NOT bool_or(showed_up)) n
                    JOIN (SELECT event_id, min(CAST(arrival_at AS DATE)) AS fair FROM staged_registrations GROUP BY event_id) f
                      ON f.event_id = n.event_id AND f.fair < DATE '2026-07-01'
                    LEFT JOIN (
                        SELECT person_id, CAST(registered_at AS DATE) AS day FROM staged_registrations
                        UNION ALL SELECT person_id, CAST(sent_at AS DATE) FROM staged_messages WHERE clicked
                        UNION ALL SELECT person_id, CAST(created_at AS DATE) FROM staged_sessions) a
                      ON a.person_id = n.person_id AND a.day > f.fair AND a.day < DATE '2026-07-01'
                    GROUP BY ALL))
            GROUP BY day)
        WHERE returned > 0""",
    "audience_delivery": """
        SELECT a.person_id, a.life_moment, a.lead_class, e.checked_at, coalesce(e.decision, 'unproven') AS decision,
               CASE WHEN e.decision = 'released' THEN e.consent_since END AS consent_since
        FROM activation a LEFT JOIN (
            SELECT person_id, exported_at AS checked_at,
                   CASE WHEN NOT consent THEN 'refused' WHEN closed THEN 'inactive' ELSE 'released' END AS decision,
                   min(CASE WHEN consent THEN exported_at END) OVER (PARTITION BY person_id, refusals) AS consent_since,
                   row_number() OVER (PARTITION BY person_id ORDER BY exported_at DESC) AS back
            FROM (
                SELECT *, count_if(NOT consent) OVER (PARTITION BY person_id ORDER BY exported_at) AS refusals
                FROM (
                    SELECT nkey(person_id) AS person_id, exported_at, bool_and(coalesce(lower(strip(optin_commercial)) = 'true', false)) AS consent,
                           bool_or(coalesce(strip(account_status), '') NOT IN ('', 'Toujours inscrit')) AS closed
                    FROM account_exports WHERE exported_at < TIMESTAMP '2026-07-01' GROUP BY 1, 2))) e
          ON e.person_id = a.person_id AND e.back = 1""",
}


# Statements over the raw tables alone, without the lead chain.
PLAIN = {
    "weekly_sessions": """
        SELECT week_start, strftime(week_start, '%Y-%m-%d') || '/' || strftime(week_start + INTERVAL 6 DAY, '%Y-%m-%d') AS week,
               sessions, ended
        FROM (
            SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*)::BIGINT AS sessions,
                   count(*) FILTER (WHERE status = 'ended')::BIGINT AS ended
            FROM sessions WHERE created_at IS NOT NULL GROUP BY 1
        ) ORDER BY week_start DESC LIMIT 16""",
}


def all_statements() -> dict:
    """Every statement as complete SQL text, keyed by job name."""
    out = {name: _chain(select) for name, select in {**STATEMENTS, **CONSENT_AND_OUTCOMES, **ENGAGEMENT_AND_DELIVERY, **slice_statements()}.items()}
    out.update({name: with_macros(select) for name, select in {**PLAIN, **PLAIN_EXTRA}.items()})
    return out
