-- include: base
SELECT content_type_csv, avg(avg_duration_seconds) AS avg_duration
FROM known WHERE views > 0 AND title IS NOT NULL AND content_type_csv <> 'Unknown'
GROUP BY content_type_csv
