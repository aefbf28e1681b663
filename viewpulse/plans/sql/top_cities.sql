-- include: base
SELECT CAST(row_number() OVER (ORDER BY views DESC, city) AS INTEGER) AS position, city, views
FROM (SELECT city, sum(views) AS views FROM known WHERE city <> 'Unknown City' AND views > 0 GROUP BY 1)
ORDER BY position LIMIT 10
