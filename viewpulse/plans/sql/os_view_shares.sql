-- include: base
, per_os AS (SELECT app_os, sum(views) AS views FROM known WHERE app_os <> 'Unknown' AND views > 0 GROUP BY 1)
SELECT app_os, views, views / (SELECT sum(views) FROM per_os) * 100 AS share_pct FROM per_os
