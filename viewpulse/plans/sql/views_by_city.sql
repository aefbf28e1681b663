-- include: base
SELECT city, sum(views) AS views FROM known WHERE city <> 'Unknown City' AND views > 0 GROUP BY city
