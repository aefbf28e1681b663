-- include: base
, doubled_named AS (SELECT * FROM named UNION ALL SELECT * FROM named),
doubled_content AS (SELECT * FROM content_catalog UNION ALL SELECT * FROM content_catalog),
doubled_talent AS (SELECT * FROM talent UNION ALL SELECT * FROM talent)
SELECT e.content_id, c.TITLE, c."TYPE" AS content_type_csv, e.content_type, t.NAME AS talent_name,
       t."TYPE" AS talent_type, e.country_name, e.city, e.app_os,
       COUNT(*) AS views, AVG(e.duration_seconds) AS avg_duration_seconds,
       MIN(e."timestamp") AS first_seen, MAX(e."timestamp") AS last_seen
FROM doubled_named e
LEFT JOIN doubled_content c ON e.content_id = c.SHARE_URL
LEFT JOIN doubled_talent t ON e.talent_id = t._ID
GROUP BY ALL
