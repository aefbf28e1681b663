-- include: base
SELECT views, avg_duration_seconds, substring(title, 1, 30) || '...' AS label
FROM known WHERE views > 0 AND avg_duration_seconds > 0
