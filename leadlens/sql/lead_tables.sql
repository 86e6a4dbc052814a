-- Staged tables, profiles, scores and activatable leads, written as plain SQL over the raw
-- source tables (people, registrations, messages, sessions, dim_*). Used by the tests as an
-- independent statement of what the Spark jobs compute. {as_of} is a timestamp literal.
WITH
staged_people AS (
    SELECT
        k AS person_id, r.account_created_at, r.birth_date, r.email, r.phone, r.region,
        r.acquisition_source,
        nkey(r.level_id) AS level_id, nkey(r.profile_id) AS profile_id,
        nkey(r.domain_id) AS domain_id, nkey(r.track_id) AS track_id,
        coalesce(lower(regexp_replace(r.optin_commercial, '^\s+|\s+$', '', 'g')) = 'true', false) AS optin_commercial,
        coalesce(lower(r.optin_newsletter) = 'true', false) AS optin_newsletter,
        coalesce(lower(r.optin_finance) = 'true', false) AS optin_finance,
        coalesce(lower(r.optin_housing) = 'true', false) AS optin_housing,
        coalesce(lower(r.optin_coaching) = 'true', false) AS optin_coaching,
        coalesce(lower(r.optin_health) = 'true', false) AS optin_health,
        r.account_status
    FROM (
        SELECT nkey(p.person_id) AS k,
               arg_min(p, (p.person_id IS NOT NULL, p.person_id, p.account_created_at IS NOT NULL, p.account_created_at,
                           p.birth_date IS NOT NULL, p.birth_date, p.gender IS NOT NULL, p.gender,
                           p.acquisition_source IS NOT NULL, p.acquisition_source, p.email IS NOT NULL, p.email,
                           p.phone IS NOT NULL, p.phone, p.profile_id IS NOT NULL, p.profile_id,
                           p.level_id IS NOT NULL, p.level_id, p.domain_id IS NOT NULL, p.domain_id,
                           p.track_id IS NOT NULL, p.track_id, p.postal_code IS NOT NULL, p.postal_code,
                           p.region IS NOT NULL, p.region, p.department IS NOT NULL, p.department,
                           p.country IS NOT NULL, p.country, p.optin_commercial IS NOT NULL, p.optin_commercial,
                           p.optin_newsletter IS NOT NULL, p.optin_newsletter, p.optin_finance IS NOT NULL, p.optin_finance,
                           p.optin_housing IS NOT NULL, p.optin_housing, p.optin_coaching IS NOT NULL, p.optin_coaching,
                           p.optin_health IS NOT NULL, p.optin_health, p.account_status IS NOT NULL, p.account_status)) AS r
        FROM people p
        WHERE nkey(p.person_id) IS NOT NULL
        GROUP BY 1
    )
),
dim_rows AS (
    SELECT 'level' AS dimension, level_id AS raw_id, study_level AS raw_label FROM dim_level
    UNION ALL SELECT 'profile', profile_id, profile FROM dim_profile
    UNION ALL SELECT 'domain', domain_id, domain FROM dim_domain
    UNION ALL SELECT 'track', track_id, track FROM dim_track
),
lookup AS (
    SELECT dimension, nkey(raw_id) AS id,
           arg_min(raw_label, (raw_id, raw_label IS NOT NULL, raw_label)) AS label
    FROM dim_rows WHERE nkey(raw_id) IS NOT NULL GROUP BY 1, 2
),
accounts AS (
    SELECT p.*, l.label AS study_level, pr.label AS profile, d.label AS domaine_etude, t.label AS serie
    FROM staged_people p
    LEFT JOIN lookup l ON l.dimension = 'level' AND l.id = p.level_id
    LEFT JOIN lookup pr ON pr.dimension = 'profile' AND pr.id = p.profile_id
    LEFT JOIN lookup d ON d.dimension = 'domain' AND d.id = p.domain_id
    LEFT JOIN lookup t ON t.dimension = 'track' AND t.id = p.track_id
),
staged_registrations AS (
    SELECT registration_id, nkey(person_id) AS person_id, season, event_id, fair_code, city,
           coalesce(lower(showed_up) = 'true', false) AS showed_up, registered_at, arrival_at,
           study_level, children_level, field_interest, channel_interest
    FROM (SELECT DISTINCT * FROM registrations)
),
staged_messages AS (
    SELECT message_id, nkey(person_id) AS person_id, journey_id, journey_name, service, sent_at, season,
           coalesce(lower(opened) = 'true', false) AS opened,
           coalesce(lower(clicked) = 'true', false) AS clicked,
           coalesce(lower(unsubscribed) = 'true', false) AS unsubscribed
    FROM (SELECT DISTINCT * FROM messages)
),
staged_sessions AS (
    SELECT session_id, nkey(person_id) AS person_id, status, created_at, last_message_at FROM sessions
),
reg_levels AS (
    SELECT *, nullif(CASE WHEN study_level IS NULL OR study_level = '' THEN children_level ELSE study_level END, '') AS lvl
    FROM staged_registrations WHERE person_id IS NOT NULL
),
registration_rollup AS (
    SELECT person_id,
           count(*)::BIGINT AS event_registrations,
           count_if(showed_up)::BIGINT AS events_attended,
           count_if(showed_up) = 0 AS no_show,
           max(registered_at) AS last_salon_date,
           coalesce(string_agg(DISTINCT season, ';' ORDER BY season), '') AS seasons,
           arg_min(lvl, (registered_at IS NULL, registered_at, registration_id)) FILTER (WHERE lvl IS NOT NULL) AS first_level,
           arg_min(field_interest, (registered_at IS NULL, registered_at, registration_id)) FILTER (WHERE field_interest IS NOT NULL) AS first_field,
           arg_min(channel_interest, (registered_at IS NULL, registered_at, registration_id)) FILTER (WHERE channel_interest IS NOT NULL) AS first_channel,
           arg_min(city, (registered_at IS NULL, registered_at, registration_id)) FILTER (WHERE city IS NOT NULL) AS first_city
    FROM reg_levels GROUP BY person_id
),
message_rollup AS (
    SELECT person_id, count(*)::BIGINT AS emails_received, bool_or(opened) AS email_opened,
           bool_or(clicked) AS email_clicked, max(sent_at) AS last_crm_date
    FROM staged_messages WHERE person_id IS NOT NULL GROUP BY person_id
),
session_rollup AS (
    SELECT person_id, count(*)::BIGINT AS chatbot_sessions, max(last_message_at) AS chatbot_last_date
    FROM staged_sessions WHERE person_id IS NOT NULL GROUP BY person_id
),
profile_base AS (
    SELECT r.*, a.account_created_at, a.birth_date, a.email, a.phone, a.region, a.acquisition_source,
           a.profile, a.domaine_etude, a.serie, a.optin_commercial, a.optin_finance, a.optin_housing,
           a.optin_coaching, a.account_status,
           CASE WHEN a.study_level IS NULL OR regexp_replace(a.study_level, '^\s+|\s+$', '', 'g') = ''
                THEN r.first_level ELSE a.study_level END AS study_level,
           coalesce(m.emails_received, 0)::BIGINT AS emails_received,
           coalesce(m.email_opened, false) AS email_opened,
           coalesce(m.email_clicked, false) AS email_clicked,
           m.last_crm_date,
           coalesce(s.chatbot_sessions, 0)::BIGINT AS chatbot_sessions,
           s.chatbot_last_date
    FROM registration_rollup r
    LEFT JOIN accounts a ON a.person_id = r.person_id
    LEFT JOIN message_rollup m ON m.person_id = r.person_id
    LEFT JOIN session_rollup s ON s.person_id = r.person_id
),
profiles AS (
    SELECT person_id, event_registrations, events_attended, no_show, last_salon_date, seasons,
           study_level,
           CASE WHEN study_level IS NULL THEN ''
                WHEN regexp_replace(split_part(split_part(study_level, ';', 1), '¤', 1), '^\s+|\s+$', '', 'g') IN ('nan', 'None', '(Vide)') THEN ''
                ELSE regexp_replace(split_part(split_part(study_level, ';', 1), '¤', 1), '^\s+|\s+$', '', 'g') END AS level_label,
           first_field AS field_interest, first_channel AS channel_interest, first_city AS city,
           account_created_at, birth_date, email, phone, region, acquisition_source, profile, domaine_etude, serie,
           optin_commercial, optin_finance, optin_housing, optin_coaching, account_status,
           emails_received, email_opened, email_clicked, last_crm_date, chatbot_sessions, chatbot_last_date,
           CASE WHEN coalesce(last_salon_date, last_crm_date, chatbot_last_date, account_created_at) IS NULL THEN NULL
                ELSE greatest(coalesce(last_salon_date, TIMESTAMP '0001-01-01'), coalesce(last_crm_date, TIMESTAMP '0001-01-01'),
                              coalesce(chatbot_last_date, TIMESTAMP '0001-01-01'), coalesce(account_created_at, TIMESTAMP '0001-01-01')) END AS last_interaction
    FROM profile_base
),
parts AS (
    SELECT *,
        round_even(least(greatest(100.0 * exp(-0.015 * coalesce(days_to(last_interaction, {as_of}), 365)), 0.0), 100.0) * 100, 0) / 100 AS score_freshness,
        round_even(least(greatest(100.0 * tanh((20.0 * event_registrations + 10.0 * events_attended + 15.0 * chatbot_sessions
              + 12.0 * (CASE WHEN email_clicked THEN 1 ELSE 0 END) + 5.0 * (CASE WHEN email_opened THEN 1 ELSE 0 END)) / 200.0), 0.0), 100.0) * 100, 0) / 100 AS score_intent,
        (CASE WHEN email IS NOT NULL THEN 25 ELSE 0 END + CASE WHEN phone IS NOT NULL THEN 15 ELSE 0 END
         + CASE WHEN region IS NOT NULL THEN 15 ELSE 0 END + CASE WHEN birth_date IS NOT NULL THEN 10 ELSE 0 END
         + CASE WHEN domaine_etude IS NOT NULL THEN 15 ELSE 0 END + CASE WHEN level_label <> '' THEN 20 ELSE 0 END)::DOUBLE AS score_completeness
    FROM profiles
),
scores AS (
    SELECT *, round_even((0.35::DOUBLE * score_freshness + 0.45::DOUBLE * score_intent + 0.20::DOUBLE * score_completeness) * 100, 0) / 100 AS composite_score
    FROM parts
),
scored AS (
    SELECT *, pclass(row_number() OVER (ORDER BY composite_score, person_id), count(*) OVER ()) AS lead_class FROM scores
),
kept AS (
    SELECT *,
        CASE WHEN coalesce(optin_finance, false) OR contains_any(lower(coalesce(domaine_etude, '')), ['banque', 'finance', 'assurance', 'comptab']) THEN 'financial_entry'
             WHEN coalesce(optin_housing, false) OR contains_any(lower(coalesce(domaine_etude, '')), ['logement', 'immobilier']) THEN 'housing_transition'
             WHEN coalesce(optin_coaching, false) THEN 'coaching'
             WHEN chatbot_sessions > 0 OR contains_any(lower(coalesce(level_label, '')), ['terminale', 'première', 'seconde', '3ème', '4ème', 'lycée', 'bts', 'bac+1']) THEN 'orientation_decision'
             ELSE 'undifferentiated' END AS life_moment,
        coalesce(days_to(last_interaction, {as_of}), 9999) AS recency_days,
        trunc(days_to(birth(birth_date), {as_of}) / 365.25)::BIGINT AS estimated_age
    FROM scored
    WHERE coalesce(optin_commercial, false)
      AND (birth(birth_date) IS NULL OR days_to(birth(birth_date), {as_of}) >= 6575)
      AND (account_status IS NULL OR regexp_replace(account_status, '^\s+|\s+$', '', 'g') IN ('', 'Toujours inscrit'))
),
activation AS (
    SELECT person_id,
           pclass(row_number() OVER (ORDER BY composite_score, person_id), count(*) OVER ()) AS lead_class,
           composite_score, score_freshness, score_intent, score_completeness, life_moment,
           CASE WHEN recency_days BETWEEN 0 AND 7 THEN '0-7d' WHEN recency_days BETWEEN 8 AND 30 THEN '8-30d'
                WHEN recency_days BETWEEN 31 AND 90 THEN '31-90d' WHEN recency_days BETWEEN 91 AND 365 THEN '91-365d'
                WHEN recency_days BETWEEN 366 AND 99999 THEN '365d+' END AS recency_bucket,
           level_label, field_interest, city, region, acquisition_source, estimated_age, no_show,
           event_registrations, events_attended, chatbot_sessions, email_opened, email_clicked
    FROM kept
)
