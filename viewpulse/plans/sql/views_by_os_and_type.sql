-- include: base
SELECT app_os, content_type_csv, sum(views) AS views
FROM known WHERE app_os <> 'Unknown' AND content_type_csv <> 'Unknown' AND views > 0
GROUP BY app_os, content_type_csv
