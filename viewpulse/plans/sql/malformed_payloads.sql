SELECT source_file, received_at, ANONID, LOG, GEO,
       coalesce(LOG IS NOT NULL AND NOT coalesce(json_type(TRY_CAST(LOG AS JSON)) = 'OBJECT', false), false) AS bad_log,
       coalesce(GEO IS NOT NULL AND NOT coalesce(json_type(TRY_CAST(GEO AS JSON)) = 'OBJECT', false), false) AS bad_geo
FROM app_events
WHERE (LOG IS NOT NULL AND NOT coalesce(json_type(TRY_CAST(LOG AS JSON)) = 'OBJECT', false))
   OR (GEO IS NOT NULL AND NOT coalesce(json_type(TRY_CAST(GEO AS JSON)) = 'OBJECT', false))
