-- include: base
,
-- include: talent_efficiency
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, talent_name) AS INTEGER) AS position, *
FROM talent_eff ORDER BY position LIMIT 10
