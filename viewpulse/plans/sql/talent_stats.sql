-- include: base
SELECT talent_name, sum(views) AS total_views, avg(avg_duration_seconds) AS avg_duration,
       count(DISTINCT content_id) AS content_count
FROM known WHERE talent_name <> 'Unknown Talent' AND views > 0
GROUP BY talent_name
