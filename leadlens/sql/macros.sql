-- Scalar macros shared by the SQL statements: person-key rule, floored day counts,
-- percentile class of a rank, keyword match and lenient birth-date parsing.
CREATE OR REPLACE TEMP MACRO nkey(x) AS
    CASE WHEN regexp_replace(regexp_replace(CAST(x AS VARCHAR), '^\s+|\s+$', '', 'g'), '\.0$', '') IN ('', 'nan', 'None') THEN NULL
         ELSE regexp_replace(regexp_replace(CAST(x AS VARCHAR), '^\s+|\s+$', '', 'g'), '\.0$', '') END;
CREATE OR REPLACE TEMP MACRO days_to(t, as_of) AS
    CAST(fdiv(date_diff('microsecond', CAST(t AS TIMESTAMP), CAST(as_of AS TIMESTAMP)), 86400000000) AS BIGINT);
CREATE OR REPLACE TEMP MACRO pclass(r, n) AS
    CASE WHEN 100 * (r - 1) <= 55 * (n - 1) THEN 'C' WHEN 100 * (r - 1) <= 85 * (n - 1) THEN 'B' ELSE 'A' END;
CREATE OR REPLACE TEMP MACRO contains_any(s, words) AS
    len(list_filter(words, lambda w: contains(s, w))) > 0;
CREATE OR REPLACE TEMP MACRO birth(x) AS
    CASE WHEN regexp_matches(trim(x), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(trim(x), '%Y-%m-%d')
         WHEN regexp_matches(trim(x), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(trim(x), '%d/%m/%Y')
         WHEN regexp_matches(trim(x), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(trim(x), 1, 10), '%Y-%m-%d')
         END;
CREATE OR REPLACE TEMP MACRO strip(x) AS regexp_replace(CAST(x AS VARCHAR), '^\s+|\s+$', '', 'g');
CREATE OR REPLACE TEMP MACRO num_or_zero(x) AS
    CASE WHEN regexp_matches(strip(x), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(strip(x) AS DOUBLE) ELSE 0.0 END;
CREATE OR REPLACE TEMP MACRO h(x) AS ('0x' || substr(md5(CAST(x AS VARCHAR)), 1, 8))::UBIGINT;
CREATE OR REPLACE TEMP MACRO nulled(x) AS
    CASE WHEN x IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE x END;
