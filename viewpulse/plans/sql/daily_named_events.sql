-- include: base
SELECT CAST(timezone('UTC', event_time) AS DATE) AS date, count(*) AS events, count(content_id) AS with_content
FROM parsed_times WHERE event_time IS NOT NULL
GROUP BY 1
