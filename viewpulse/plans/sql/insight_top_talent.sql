-- include: base
SELECT talent_name, sum(views) AS total_views,
       '⭐ **Top Talent**: ' || talent_name || ' with ' || format('{:,d}', sum(views)) || ' total views' AS message
FROM known WHERE views > 0 AND title IS NOT NULL AND talent_name <> 'Unknown Talent'
GROUP BY talent_name ORDER BY total_views DESC, talent_name LIMIT 1
