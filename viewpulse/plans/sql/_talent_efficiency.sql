talent_eff AS (
    SELECT * FROM (
        SELECT talent_name, sum(views) AS total_views, avg(avg_duration_seconds) AS avg_duration,
               count(DISTINCT content_id) AS content_count,
               sum(views) / count(DISTINCT content_id) AS views_per_content
        FROM known WHERE talent_name <> 'Unknown Talent' AND views > 0
        GROUP BY talent_name)
    WHERE avg_duration IS NOT NULL
)
