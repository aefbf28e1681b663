-- include: base
, csv_content AS (
    SELECT coalesce(SHARE_URL, '') AS SHARE_URL, coalesce(TITLE, '') AS TITLE, coalesce("TYPE", '') AS "TYPE"
    FROM content_catalog
)
SELECT e.content_id, c.TITLE, c."TYPE" AS content_type_csv, e.content_type, t.NAME AS talent_name,
       t."TYPE" AS talent_type, e.country_name, e.city, e.app_os,
       COUNT(*) AS views, AVG(e.duration_seconds) AS avg_duration_seconds,
       MIN(e."timestamp") AS first_seen, MAX(e."timestamp") AS last_seen
FROM named e
LEFT JOIN csv_content c ON e.content_id = c.SHARE_URL
LEFT JOIN talent t ON e.talent_id = t._ID
GROUP BY ALL
