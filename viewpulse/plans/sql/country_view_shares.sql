-- include: base
, top AS (
    SELECT country_name, views FROM (SELECT country_name, sum(views) AS views FROM known
        WHERE country_name <> 'Unknown Country' AND views > 0 GROUP BY 1)
    ORDER BY views DESC, country_name LIMIT 10
)
SELECT country_name, views, views / (SELECT sum(views) FROM top) * 100 AS share_pct FROM top
