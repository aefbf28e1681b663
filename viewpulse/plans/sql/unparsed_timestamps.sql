-- include: base
SELECT "timestamp" AS timestamp_text, count(*) AS events
FROM parsed_times WHERE event_time IS NULL
GROUP BY 1
