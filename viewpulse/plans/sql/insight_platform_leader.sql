-- include: base
, per_os AS (SELECT app_os, sum(views) AS views FROM known
             WHERE views > 0 AND title IS NOT NULL AND app_os <> 'Unknown' GROUP BY 1)
SELECT app_os, views, views / (SELECT sum(views) FROM per_os) * 100 AS share_pct,
       '📱 **Platform Leader**: ' || app_os || ' accounts for '
       || printf('%.1f', views / (SELECT sum(views) FROM per_os) * 100) || '% of views' AS message
FROM per_os ORDER BY views DESC, app_os LIMIT 1
