-- include: base
SELECT country_name, sum(views) AS views FROM known WHERE country_name <> 'Unknown Country' AND views > 0 GROUP BY country_name
