SELECT ANONID, LOG, GEO,
       arg_min(source_file, (received_at, source_file)) AS source_file,
       min(received_at) AS received_at, count(*) AS copies
FROM app_events GROUP BY ANONID, LOG, GEO
