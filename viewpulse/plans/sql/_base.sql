-- include: flat_events
named AS (
    SELECT content_id, content_talent_id AS talent_id, proxy_description, content_type, country_name, city,
           "timestamp", event, app_os, CAST(content_duration AS DOUBLE) AS duration_seconds
    FROM flat
    WHERE event IS NOT NULL
),
page_text AS (
    SELECT page_id,
           regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                          '(?is)<script\b.*?</script>', '', 'g') AS h
    FROM talent_pages
),
page_tables AS (
    SELECT page_id, unnest(regexp_extract_all(h, '(?is)<table\b.*?</table>')) AS t FROM page_text
),
row_groups AS (
    SELECT page_id, unnest(regexp_split_to_array(t, '(?i)<(?:table|thead|tbody|tfoot)\b[^>]*>')) AS seg
    FROM page_tables
),
table_rows AS (
    SELECT page_id, unnest(regexp_extract_all(seg, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)[2:]) AS tr
    FROM row_groups
),
row_values AS (
    SELECT page_id,
           flatten(list_transform(
               regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td>', 1),
               lambda c: list_transform(
                   list_filter(
                       string_split_regex(
                           regexp_replace(c, '(?is)<(b|a|i|em|strong|span|font|u)\b[^>]*>.*?</(b|a|i|em|strong|span|font|u)>', '', 'g'),
                           '(?i)<br\s*/?>'),
                       lambda s: s <> ''),
                   lambda s: replace(replace(replace(replace(replace(s, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'))
           )) AS vals
    FROM table_rows
),
talent AS (
    SELECT page_id, vals[1] AS _ID, vals[2] AS NAME, vals[3] AS SHORT_NAME, vals[4] AS "TYPE"
    FROM row_values
    WHERE len(vals) = 4
),
mart AS (
    SELECT e.content_id, c.TITLE, c."TYPE" AS content_type_csv, e.content_type, t.NAME AS talent_name,
           t."TYPE" AS talent_type, e.country_name, e.city, e.app_os,
           COUNT(*) AS views, AVG(e.duration_seconds) AS avg_duration_seconds,
           MIN(e."timestamp") AS first_seen, MAX(e."timestamp") AS last_seen
    FROM named e
    LEFT JOIN content_catalog c ON e.content_id = c.SHARE_URL
    LEFT JOIN talent t ON e.talent_id = t._ID
    GROUP BY ALL
),
clean AS (
    SELECT coalesce(app_os, 'Unknown') AS app_os,
           coalesce(content_id, 'Unknown') AS content_id,
           coalesce(TITLE, 'Untitled Content') AS title,
           coalesce(content_type, 'Unknown') AS content_type,
           coalesce(talent_name, 'Unknown Talent') AS talent_name,
           coalesce(country_name, 'Unknown Country') AS country_name,
           coalesce(city, 'Unknown City') AS city,
           coalesce(views, 0) AS views,
           coalesce(avg_duration_seconds, (SELECT avg(avg_duration_seconds) FROM mart)) AS avg_duration_seconds,
           first_seen, last_seen,
           coalesce(content_type, 'Unknown') AS content_type_csv
    FROM mart
    WHERE coalesce(views, 0) >= 0
),
known AS (
    SELECT * FROM clean
    WHERE talent_name <> 'Unknown Talent' AND content_type_csv <> 'Unknown'
      AND country_name <> 'Unknown Country' AND app_os <> 'Unknown' AND views > 0
),
parsed_times AS (
    SELECT n.*,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
                THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                                   ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS event_time
    FROM named n
)
