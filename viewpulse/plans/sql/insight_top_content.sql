-- include: base
SELECT title, talent_name, views,
       '🏆 **Top Performer**: ''' || substring(title, 1, 50) || '...'' by ' || talent_name || ' with '
       || format('{:,d}', views) || ' views' AS message
FROM known WHERE views > 0 AND title IS NOT NULL
ORDER BY views DESC, title ASC NULLS LAST, avg_duration_seconds ASC NULLS LAST, talent_name ASC NULLS LAST
LIMIT 1
