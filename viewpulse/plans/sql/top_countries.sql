-- include: base
SELECT CAST(row_number() OVER (ORDER BY views DESC, country_name) AS INTEGER) AS position, country_name, views
FROM (SELECT country_name, sum(views) AS views FROM known
      WHERE country_name <> 'Unknown Country' AND views > 0 GROUP BY 1)
ORDER BY position LIMIT 10
