-- include: base
, chosen AS (
    SELECT views,
           CASE WHEN (SELECT count(first_seen) FROM known) > 0 THEN first_seen ELSE last_seen END AS t
    FROM known
), stamped AS (
    SELECT views,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
                THEN TRY_CAST(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
           END AS instant
    FROM chosen
)
SELECT CAST(timezone('UTC', instant) AS DATE) AS date, sum(views) AS views
FROM stamped WHERE instant IS NOT NULL
GROUP BY 1
