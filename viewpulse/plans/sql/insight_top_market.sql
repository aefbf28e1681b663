-- include: base
SELECT country_name, sum(views) AS views,
       '🌍 **Top Market**: ' || country_name || ' accounts for ' || format('{:,d}', sum(views)) || ' views' AS message
FROM known WHERE views > 0 AND title IS NOT NULL AND country_name <> 'Unknown Country'
GROUP BY country_name ORDER BY views DESC, country_name LIMIT 1
