-- include: base
SELECT CAST(row_number() OVER (ORDER BY views DESC, title ASC NULLS LAST, avg_duration_seconds ASC NULLS LAST,
                               talent_name ASC NULLS LAST) AS INTEGER) AS position,
       title, substring(title, 1, 50) || '...' AS label, views, avg_duration_seconds, talent_name
FROM known WHERE views > 0 AND title IS NOT NULL
ORDER BY position LIMIT 15
