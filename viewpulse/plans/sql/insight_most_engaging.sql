-- include: base
SELECT content_type_csv, avg(avg_duration_seconds) AS avg_duration,
       '📺 **Most Engaging**: ' || content_type_csv || ' content has highest avg duration ('
       || printf('%.0f', avg(avg_duration_seconds)) || 's)' AS message
FROM known WHERE views > 0 AND title IS NOT NULL AND content_type_csv <> 'Unknown'
GROUP BY content_type_csv HAVING avg(avg_duration_seconds) IS NOT NULL
ORDER BY avg_duration DESC, content_type_csv LIMIT 1
