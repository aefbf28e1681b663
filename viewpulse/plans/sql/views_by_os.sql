-- include: base
SELECT app_os, sum(views) AS views FROM known WHERE app_os <> 'Unknown' AND views > 0 GROUP BY app_os
