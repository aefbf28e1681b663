-- include: base
SELECT 'talent_name' AS dimension, talent_name AS value, sum(views) AS views FROM known
    WHERE views > 0 AND talent_name <> 'Unknown Talent' GROUP BY 2
UNION ALL SELECT 'country_name', country_name, sum(views) FROM known
    WHERE views > 0 AND country_name <> 'Unknown Country' GROUP BY 2
UNION ALL SELECT 'city', city, sum(views) FROM known WHERE views > 0 AND city <> 'Unknown City' GROUP BY 2
UNION ALL SELECT 'app_os', app_os, sum(views) FROM known WHERE views > 0 AND app_os <> 'Unknown' GROUP BY 2
UNION ALL SELECT 'content_type_csv', content_type_csv, sum(views) FROM known
    WHERE views > 0 AND content_type_csv <> 'Unknown' GROUP BY 2
