-- include: base
SELECT column_name, null_count FROM (
    UNPIVOT (
        SELECT count(*) - count(app_os) AS app_os, count(*) - count(content_id) AS content_id,
               count(*) - count(title) AS title, count(*) - count(content_type) AS content_type,
               count(*) - count(talent_name) AS talent_name, count(*) - count(country_name) AS country_name,
               count(*) - count(city) AS city, count(*) - count(views) AS views,
               count(*) - count(avg_duration_seconds) AS avg_duration_seconds,
               count(*) - count(first_seen) AS first_seen, count(*) - count(last_seen) AS last_seen,
               count(*) - count(content_type_csv) AS content_type_csv
        FROM clean)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
