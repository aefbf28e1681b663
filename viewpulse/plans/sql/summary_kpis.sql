-- include: base
SELECT coalesce(sum(views), 0) AS total_views, count(DISTINCT content_id) AS unique_content,
       avg(avg_duration_seconds) AS avg_duration, count(DISTINCT talent_name) AS unique_talent
FROM known
