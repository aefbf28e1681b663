WITH payloads AS (
    SELECT ANONID, LOG, GEO, source_file, received_at,
        coalesce(json_type(TRY_CAST(LOG AS JSON)) = 'OBJECT', false) AS l_ok,
        coalesce(json_type(TRY_CAST(GEO AS JSON)) = 'OBJECT', false) AS g_ok,
        CASE WHEN json_type(TRY_CAST(LOG AS JSON)) = 'OBJECT' THEN TRY_CAST(LOG AS JSON) END AS l,
        CASE WHEN json_type(TRY_CAST(GEO AS JSON)) = 'OBJECT' THEN TRY_CAST(GEO AS JSON) END AS g
    FROM app_events
),
flat AS (
    SELECT
        CASE WHEN g_ok AND (json_extract(g, '$."ANONID"') IS NOT NULL AND json_type(json_extract(g, '$."ANONID"')) <> 'OBJECT') THEN json_extract_string(g, '$."ANONID"') WHEN l_ok AND (json_extract(l, '$."ANONID"') IS NOT NULL AND json_type(json_extract(l, '$."ANONID"')) <> 'OBJECT') THEN json_extract_string(l, '$."ANONID"') ELSE ANONID END AS ANONID,
        CASE WHEN g_ok AND (json_extract(g, '$."event"') IS NOT NULL AND json_type(json_extract(g, '$."event"')) <> 'OBJECT') THEN json_extract_string(g, '$."event"') WHEN l_ok AND (json_extract(l, '$."event"') IS NOT NULL AND json_type(json_extract(l, '$."event"')) <> 'OBJECT') THEN json_extract_string(l, '$."event"') ELSE CAST(NULL AS VARCHAR) END AS event,
        CASE WHEN g_ok AND (json_extract(g, '$."type"') IS NOT NULL AND json_type(json_extract(g, '$."type"')) <> 'OBJECT') THEN json_extract_string(g, '$."type"') WHEN l_ok AND (json_extract(l, '$."type"') IS NOT NULL AND json_type(json_extract(l, '$."type"')) <> 'OBJECT') THEN json_extract_string(l, '$."type"') ELSE CAST(NULL AS VARCHAR) END AS type,
        CASE WHEN g_ok AND (json_extract(g, '$."source"') IS NOT NULL AND json_type(json_extract(g, '$."source"')) <> 'OBJECT') THEN json_extract_string(g, '$."source"') WHEN l_ok AND (json_extract(l, '$."source"') IS NOT NULL AND json_type(json_extract(l, '$."source"')) <> 'OBJECT') THEN json_extract_string(l, '$."source"') ELSE CAST(NULL AS VARCHAR) END AS source,
        CASE WHEN g_ok AND (json_extract(g, '$."sha1"') IS NOT NULL AND json_type(json_extract(g, '$."sha1"')) <> 'OBJECT') THEN json_extract_string(g, '$."sha1"') WHEN l_ok AND (json_extract(l, '$."sha1"') IS NOT NULL AND json_type(json_extract(l, '$."sha1"')) <> 'OBJECT') THEN json_extract_string(l, '$."sha1"') ELSE CAST(NULL AS VARCHAR) END AS sha1,
        CASE WHEN g_ok AND (json_extract(g, '$."timestamp"') IS NOT NULL AND json_type(json_extract(g, '$."timestamp"')) <> 'OBJECT') THEN json_extract_string(g, '$."timestamp"') WHEN l_ok AND (json_extract(l, '$."timestamp"') IS NOT NULL AND json_type(json_extract(l, '$."timestamp"')) <> 'OBJECT') THEN json_extract_string(l, '$."timestamp"') ELSE CAST(NULL AS VARCHAR) END AS timestamp,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."app"')) = 'OBJECT' AND json_extract(g, '$."app"."os"') IS NOT NULL) THEN json_extract_string(g, '$."app"."os"') WHEN g_ok AND (json_extract(g, '$."app_os"') IS NOT NULL AND json_type(json_extract(g, '$."app_os"')) <> 'OBJECT') THEN json_extract_string(g, '$."app_os"') WHEN l_ok AND (json_type(json_extract(l, '$."app"')) = 'OBJECT' AND json_extract(l, '$."app"."os"') IS NOT NULL) THEN json_extract_string(l, '$."app"."os"') WHEN l_ok AND (json_extract(l, '$."app_os"') IS NOT NULL AND json_type(json_extract(l, '$."app_os"')) <> 'OBJECT') THEN json_extract_string(l, '$."app_os"') ELSE CAST(NULL AS VARCHAR) END AS app_os,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."app"')) = 'OBJECT' AND json_extract(g, '$."app"."title"') IS NOT NULL) THEN json_extract_string(g, '$."app"."title"') WHEN g_ok AND (json_extract(g, '$."app_title"') IS NOT NULL AND json_type(json_extract(g, '$."app_title"')) <> 'OBJECT') THEN json_extract_string(g, '$."app_title"') WHEN l_ok AND (json_type(json_extract(l, '$."app"')) = 'OBJECT' AND json_extract(l, '$."app"."title"') IS NOT NULL) THEN json_extract_string(l, '$."app"."title"') WHEN l_ok AND (json_extract(l, '$."app_title"') IS NOT NULL AND json_type(json_extract(l, '$."app_title"')) <> 'OBJECT') THEN json_extract_string(l, '$."app_title"') ELSE CAST(NULL AS VARCHAR) END AS app_title,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."app"')) = 'OBJECT' AND json_extract(g, '$."app"."version"') IS NOT NULL) THEN json_extract_string(g, '$."app"."version"') WHEN g_ok AND (json_extract(g, '$."app_version"') IS NOT NULL AND json_type(json_extract(g, '$."app_version"')) <> 'OBJECT') THEN json_extract_string(g, '$."app_version"') WHEN l_ok AND (json_type(json_extract(l, '$."app"')) = 'OBJECT' AND json_extract(l, '$."app"."version"') IS NOT NULL) THEN json_extract_string(l, '$."app"."version"') WHEN l_ok AND (json_extract(l, '$."app_version"') IS NOT NULL AND json_type(json_extract(l, '$."app_version"')) <> 'OBJECT') THEN json_extract_string(l, '$."app_version"') ELSE CAST(NULL AS VARCHAR) END AS app_version,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."page"')) = 'OBJECT' AND json_extract(g, '$."page"."title"') IS NOT NULL) THEN json_extract_string(g, '$."page"."title"') WHEN g_ok AND (json_extract(g, '$."page_title"') IS NOT NULL AND json_type(json_extract(g, '$."page_title"')) <> 'OBJECT') THEN json_extract_string(g, '$."page_title"') WHEN l_ok AND (json_type(json_extract(l, '$."page"')) = 'OBJECT' AND json_extract(l, '$."page"."title"') IS NOT NULL) THEN json_extract_string(l, '$."page"."title"') WHEN l_ok AND (json_extract(l, '$."page_title"') IS NOT NULL AND json_type(json_extract(l, '$."page_title"')) <> 'OBJECT') THEN json_extract_string(l, '$."page_title"') ELSE CAST(NULL AS VARCHAR) END AS page_title,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."content"')) = 'OBJECT' AND json_extract(g, '$."content"."id"') IS NOT NULL) THEN json_extract_string(g, '$."content"."id"') WHEN g_ok AND (json_extract(g, '$."content_id"') IS NOT NULL AND json_type(json_extract(g, '$."content_id"')) <> 'OBJECT') THEN json_extract_string(g, '$."content_id"') WHEN l_ok AND (json_type(json_extract(l, '$."content"')) = 'OBJECT' AND json_extract(l, '$."content"."id"') IS NOT NULL) THEN json_extract_string(l, '$."content"."id"') WHEN l_ok AND (json_extract(l, '$."content_id"') IS NOT NULL AND json_type(json_extract(l, '$."content_id"')) <> 'OBJECT') THEN json_extract_string(l, '$."content_id"') ELSE CAST(NULL AS VARCHAR) END AS content_id,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."content_talent"')) = 'OBJECT' AND json_extract(g, '$."content_talent"."id"') IS NOT NULL) THEN json_extract_string(g, '$."content_talent"."id"') WHEN g_ok AND (json_type(json_extract(g, '$."content"')) = 'OBJECT' AND json_extract(g, '$."content"."talent_id"') IS NOT NULL) THEN json_extract_string(g, '$."content"."talent_id"') WHEN g_ok AND (json_extract(g, '$."content_talent_id"') IS NOT NULL AND json_type(json_extract(g, '$."content_talent_id"')) <> 'OBJECT') THEN json_extract_string(g, '$."content_talent_id"') WHEN l_ok AND (json_type(json_extract(l, '$."content_talent"')) = 'OBJECT' AND json_extract(l, '$."content_talent"."id"') IS NOT NULL) THEN json_extract_string(l, '$."content_talent"."id"') WHEN l_ok AND (json_type(json_extract(l, '$."content"')) = 'OBJECT' AND json_extract(l, '$."content"."talent_id"') IS NOT NULL) THEN json_extract_string(l, '$."content"."talent_id"') WHEN l_ok AND (json_extract(l, '$."content_talent_id"') IS NOT NULL AND json_type(json_extract(l, '$."content_talent_id"')) <> 'OBJECT') THEN json_extract_string(l, '$."content_talent_id"') ELSE CAST(NULL AS VARCHAR) END AS content_talent_id,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."content_brand"')) = 'OBJECT' AND json_extract(g, '$."content_brand"."id"') IS NOT NULL) THEN json_extract_string(g, '$."content_brand"."id"') WHEN g_ok AND (json_type(json_extract(g, '$."content"')) = 'OBJECT' AND json_extract(g, '$."content"."brand_id"') IS NOT NULL) THEN json_extract_string(g, '$."content"."brand_id"') WHEN g_ok AND (json_extract(g, '$."content_brand_id"') IS NOT NULL AND json_type(json_extract(g, '$."content_brand_id"')) <> 'OBJECT') THEN json_extract_string(g, '$."content_brand_id"') WHEN l_ok AND (json_type(json_extract(l, '$."content_brand"')) = 'OBJECT' AND json_extract(l, '$."content_brand"."id"') IS NOT NULL) THEN json_extract_string(l, '$."content_brand"."id"') WHEN l_ok AND (json_type(json_extract(l, '$."content"')) = 'OBJECT' AND json_extract(l, '$."content"."brand_id"') IS NOT NULL) THEN json_extract_string(l, '$."content"."brand_id"') WHEN l_ok AND (json_extract(l, '$."content_brand_id"') IS NOT NULL AND json_type(json_extract(l, '$."content_brand_id"')) <> 'OBJECT') THEN json_extract_string(l, '$."content_brand_id"') ELSE CAST(NULL AS VARCHAR) END AS content_brand_id,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."content"')) = 'OBJECT' AND json_extract(g, '$."content"."type"') IS NOT NULL) THEN json_extract_string(g, '$."content"."type"') WHEN g_ok AND (json_extract(g, '$."content_type"') IS NOT NULL AND json_type(json_extract(g, '$."content_type"')) <> 'OBJECT') THEN json_extract_string(g, '$."content_type"') WHEN l_ok AND (json_type(json_extract(l, '$."content"')) = 'OBJECT' AND json_extract(l, '$."content"."type"') IS NOT NULL) THEN json_extract_string(l, '$."content"."type"') WHEN l_ok AND (json_extract(l, '$."content_type"') IS NOT NULL AND json_type(json_extract(l, '$."content_type"')) <> 'OBJECT') THEN json_extract_string(l, '$."content_type"') ELSE CAST(NULL AS VARCHAR) END AS content_type,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."content"')) = 'OBJECT' AND json_extract(g, '$."content"."duration"') IS NOT NULL) THEN json_extract_string(g, '$."content"."duration"') WHEN g_ok AND (json_extract(g, '$."content_duration"') IS NOT NULL AND json_type(json_extract(g, '$."content_duration"')) <> 'OBJECT') THEN json_extract_string(g, '$."content_duration"') WHEN l_ok AND (json_type(json_extract(l, '$."content"')) = 'OBJECT' AND json_extract(l, '$."content"."duration"') IS NOT NULL) THEN json_extract_string(l, '$."content"."duration"') WHEN l_ok AND (json_extract(l, '$."content_duration"') IS NOT NULL AND json_type(json_extract(l, '$."content_duration"')) <> 'OBJECT') THEN json_extract_string(l, '$."content_duration"') ELSE CAST(NULL AS VARCHAR) END AS content_duration,
        CASE WHEN g_ok AND (json_extract(g, '$."city"') IS NOT NULL AND json_type(json_extract(g, '$."city"')) <> 'OBJECT') THEN json_extract_string(g, '$."city"') WHEN l_ok AND (json_extract(l, '$."city"') IS NOT NULL AND json_type(json_extract(l, '$."city"')) <> 'OBJECT') THEN json_extract_string(l, '$."city"') ELSE CAST(NULL AS VARCHAR) END AS city,
        CASE WHEN g_ok AND (json_extract(g, '$."region"') IS NOT NULL AND json_type(json_extract(g, '$."region"')) <> 'OBJECT') THEN json_extract_string(g, '$."region"') WHEN l_ok AND (json_extract(l, '$."region"') IS NOT NULL AND json_type(json_extract(l, '$."region"')) <> 'OBJECT') THEN json_extract_string(l, '$."region"') ELSE CAST(NULL AS VARCHAR) END AS region,
        CASE WHEN g_ok AND (json_extract(g, '$."continent"') IS NOT NULL AND json_type(json_extract(g, '$."continent"')) <> 'OBJECT') THEN json_extract_string(g, '$."continent"') WHEN l_ok AND (json_extract(l, '$."continent"') IS NOT NULL AND json_type(json_extract(l, '$."continent"')) <> 'OBJECT') THEN json_extract_string(l, '$."continent"') ELSE CAST(NULL AS VARCHAR) END AS continent,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."country"')) = 'OBJECT' AND json_extract(g, '$."country"."name"') IS NOT NULL) THEN json_extract_string(g, '$."country"."name"') WHEN g_ok AND (json_extract(g, '$."country_name"') IS NOT NULL AND json_type(json_extract(g, '$."country_name"')) <> 'OBJECT') THEN json_extract_string(g, '$."country_name"') WHEN l_ok AND (json_type(json_extract(l, '$."country"')) = 'OBJECT' AND json_extract(l, '$."country"."name"') IS NOT NULL) THEN json_extract_string(l, '$."country"."name"') WHEN l_ok AND (json_extract(l, '$."country_name"') IS NOT NULL AND json_type(json_extract(l, '$."country_name"')) <> 'OBJECT') THEN json_extract_string(l, '$."country_name"') ELSE CAST(NULL AS VARCHAR) END AS country_name,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."country"')) = 'OBJECT' AND json_extract(g, '$."country"."code"') IS NOT NULL) THEN json_extract_string(g, '$."country"."code"') WHEN g_ok AND (json_extract(g, '$."country_code"') IS NOT NULL AND json_type(json_extract(g, '$."country_code"')) <> 'OBJECT') THEN json_extract_string(g, '$."country_code"') WHEN l_ok AND (json_type(json_extract(l, '$."country"')) = 'OBJECT' AND json_extract(l, '$."country"."code"') IS NOT NULL) THEN json_extract_string(l, '$."country"."code"') WHEN l_ok AND (json_extract(l, '$."country_code"') IS NOT NULL AND json_type(json_extract(l, '$."country_code"')) <> 'OBJECT') THEN json_extract_string(l, '$."country_code"') ELSE CAST(NULL AS VARCHAR) END AS country_code,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."country"')) = 'OBJECT' AND json_extract(g, '$."country"."code3"') IS NOT NULL) THEN json_extract_string(g, '$."country"."code3"') WHEN g_ok AND (json_extract(g, '$."country_code3"') IS NOT NULL AND json_type(json_extract(g, '$."country_code3"')) <> 'OBJECT') THEN json_extract_string(g, '$."country_code3"') WHEN l_ok AND (json_type(json_extract(l, '$."country"')) = 'OBJECT' AND json_extract(l, '$."country"."code3"') IS NOT NULL) THEN json_extract_string(l, '$."country"."code3"') WHEN l_ok AND (json_extract(l, '$."country_code3"') IS NOT NULL AND json_type(json_extract(l, '$."country_code3"')) <> 'OBJECT') THEN json_extract_string(l, '$."country_code3"') ELSE CAST(NULL AS VARCHAR) END AS country_code3,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."postal"')) = 'OBJECT' AND json_extract(g, '$."postal"."code"') IS NOT NULL) THEN json_extract_string(g, '$."postal"."code"') WHEN g_ok AND (json_extract(g, '$."postal_code"') IS NOT NULL AND json_type(json_extract(g, '$."postal_code"')) <> 'OBJECT') THEN json_extract_string(g, '$."postal_code"') WHEN l_ok AND (json_type(json_extract(l, '$."postal"')) = 'OBJECT' AND json_extract(l, '$."postal"."code"') IS NOT NULL) THEN json_extract_string(l, '$."postal"."code"') WHEN l_ok AND (json_extract(l, '$."postal_code"') IS NOT NULL AND json_type(json_extract(l, '$."postal_code"')) <> 'OBJECT') THEN json_extract_string(l, '$."postal_code"') ELSE CAST(NULL AS VARCHAR) END AS postal_code,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."conn"')) = 'OBJECT' AND json_extract(g, '$."conn"."speed"') IS NOT NULL) THEN json_extract_string(g, '$."conn"."speed"') WHEN g_ok AND (json_extract(g, '$."conn_speed"') IS NOT NULL AND json_type(json_extract(g, '$."conn_speed"')) <> 'OBJECT') THEN json_extract_string(g, '$."conn_speed"') WHEN l_ok AND (json_type(json_extract(l, '$."conn"')) = 'OBJECT' AND json_extract(l, '$."conn"."speed"') IS NOT NULL) THEN json_extract_string(l, '$."conn"."speed"') WHEN l_ok AND (json_extract(l, '$."conn_speed"') IS NOT NULL AND json_type(json_extract(l, '$."conn_speed"')) <> 'OBJECT') THEN json_extract_string(l, '$."conn_speed"') ELSE CAST(NULL AS VARCHAR) END AS conn_speed,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."conn"')) = 'OBJECT' AND json_extract(g, '$."conn"."type"') IS NOT NULL) THEN json_extract_string(g, '$."conn"."type"') WHEN g_ok AND (json_extract(g, '$."conn_type"') IS NOT NULL AND json_type(json_extract(g, '$."conn_type"')) <> 'OBJECT') THEN json_extract_string(g, '$."conn_type"') WHEN l_ok AND (json_type(json_extract(l, '$."conn"')) = 'OBJECT' AND json_extract(l, '$."conn"."type"') IS NOT NULL) THEN json_extract_string(l, '$."conn"."type"') WHEN l_ok AND (json_extract(l, '$."conn_type"') IS NOT NULL AND json_type(json_extract(l, '$."conn_type"')) <> 'OBJECT') THEN json_extract_string(l, '$."conn_type"') ELSE CAST(NULL AS VARCHAR) END AS conn_type,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."proxy"')) = 'OBJECT' AND json_extract(g, '$."proxy"."type"') IS NOT NULL) THEN json_extract_string(g, '$."proxy"."type"') WHEN g_ok AND (json_extract(g, '$."proxy_type"') IS NOT NULL AND json_type(json_extract(g, '$."proxy_type"')) <> 'OBJECT') THEN json_extract_string(g, '$."proxy_type"') WHEN l_ok AND (json_type(json_extract(l, '$."proxy"')) = 'OBJECT' AND json_extract(l, '$."proxy"."type"') IS NOT NULL) THEN json_extract_string(l, '$."proxy"."type"') WHEN l_ok AND (json_extract(l, '$."proxy_type"') IS NOT NULL AND json_type(json_extract(l, '$."proxy_type"')) <> 'OBJECT') THEN json_extract_string(l, '$."proxy_type"') ELSE CAST(NULL AS VARCHAR) END AS proxy_type,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."proxy"')) = 'OBJECT' AND json_extract(g, '$."proxy"."description"') IS NOT NULL) THEN json_extract_string(g, '$."proxy"."description"') WHEN g_ok AND (json_extract(g, '$."proxy_description"') IS NOT NULL AND json_type(json_extract(g, '$."proxy_description"')) <> 'OBJECT') THEN json_extract_string(g, '$."proxy_description"') WHEN l_ok AND (json_type(json_extract(l, '$."proxy"')) = 'OBJECT' AND json_extract(l, '$."proxy"."description"') IS NOT NULL) THEN json_extract_string(l, '$."proxy"."description"') WHEN l_ok AND (json_extract(l, '$."proxy_description"') IS NOT NULL AND json_type(json_extract(l, '$."proxy_description"')) <> 'OBJECT') THEN json_extract_string(l, '$."proxy_description"') ELSE CAST(NULL AS VARCHAR) END AS proxy_description,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."as"')) = 'OBJECT' AND json_extract(g, '$."as"."name"') IS NOT NULL) THEN json_extract_string(g, '$."as"."name"') WHEN g_ok AND (json_extract(g, '$."as_name"') IS NOT NULL AND json_type(json_extract(g, '$."as_name"')) <> 'OBJECT') THEN json_extract_string(g, '$."as_name"') WHEN l_ok AND (json_type(json_extract(l, '$."as"')) = 'OBJECT' AND json_extract(l, '$."as"."name"') IS NOT NULL) THEN json_extract_string(l, '$."as"."name"') WHEN l_ok AND (json_extract(l, '$."as_name"') IS NOT NULL AND json_type(json_extract(l, '$."as_name"')) <> 'OBJECT') THEN json_extract_string(l, '$."as_name"') ELSE CAST(NULL AS VARCHAR) END AS as_name,
        CASE WHEN g_ok AND (json_extract(g, '$."latitude"') IS NOT NULL AND json_type(json_extract(g, '$."latitude"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(g, '$."latitude"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(g, '$."latitude"') AS DOUBLE) END WHEN l_ok AND (json_extract(l, '$."latitude"') IS NOT NULL AND json_type(json_extract(l, '$."latitude"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(l, '$."latitude"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(l, '$."latitude"') AS DOUBLE) END ELSE CAST(NULL AS DOUBLE) END AS latitude,
        CASE WHEN g_ok AND (json_extract(g, '$."longitude"') IS NOT NULL AND json_type(json_extract(g, '$."longitude"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(g, '$."longitude"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(g, '$."longitude"') AS DOUBLE) END WHEN l_ok AND (json_extract(l, '$."longitude"') IS NOT NULL AND json_type(json_extract(l, '$."longitude"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(l, '$."longitude"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(l, '$."longitude"') AS DOUBLE) END ELSE CAST(NULL AS DOUBLE) END AS longitude,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."as"')) = 'OBJECT' AND json_extract(g, '$."as"."number"') IS NOT NULL) THEN CASE WHEN json_type(json_extract(g, '$."as"."number"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(g, '$."as"."number"') AS BIGINT) END WHEN g_ok AND (json_extract(g, '$."as_number"') IS NOT NULL AND json_type(json_extract(g, '$."as_number"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(g, '$."as_number"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(g, '$."as_number"') AS BIGINT) END WHEN l_ok AND (json_type(json_extract(l, '$."as"')) = 'OBJECT' AND json_extract(l, '$."as"."number"') IS NOT NULL) THEN CASE WHEN json_type(json_extract(l, '$."as"."number"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(l, '$."as"."number"') AS BIGINT) END WHEN l_ok AND (json_extract(l, '$."as_number"') IS NOT NULL AND json_type(json_extract(l, '$."as_number"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(l, '$."as_number"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(l, '$."as_number"') AS BIGINT) END ELSE CAST(NULL AS BIGINT) END AS as_number,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."area"')) = 'OBJECT' AND json_extract(g, '$."area"."code"') IS NOT NULL) THEN CASE WHEN json_type(json_extract(g, '$."area"."code"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(g, '$."area"."code"') AS BIGINT) END WHEN g_ok AND (json_extract(g, '$."area_code"') IS NOT NULL AND json_type(json_extract(g, '$."area_code"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(g, '$."area_code"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(g, '$."area_code"') AS BIGINT) END WHEN l_ok AND (json_type(json_extract(l, '$."area"')) = 'OBJECT' AND json_extract(l, '$."area"."code"') IS NOT NULL) THEN CASE WHEN json_type(json_extract(l, '$."area"."code"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(l, '$."area"."code"') AS BIGINT) END WHEN l_ok AND (json_extract(l, '$."area_code"') IS NOT NULL AND json_type(json_extract(l, '$."area_code"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(l, '$."area_code"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(l, '$."area_code"') AS BIGINT) END ELSE CAST(NULL AS BIGINT) END AS area_code,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."metro"')) = 'OBJECT' AND json_extract(g, '$."metro"."code"') IS NOT NULL) THEN CASE WHEN json_type(json_extract(g, '$."metro"."code"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(g, '$."metro"."code"') AS BIGINT) END WHEN g_ok AND (json_extract(g, '$."metro_code"') IS NOT NULL AND json_type(json_extract(g, '$."metro_code"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(g, '$."metro_code"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(g, '$."metro_code"') AS BIGINT) END WHEN l_ok AND (json_type(json_extract(l, '$."metro"')) = 'OBJECT' AND json_extract(l, '$."metro"."code"') IS NOT NULL) THEN CASE WHEN json_type(json_extract(l, '$."metro"."code"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(l, '$."metro"."code"') AS BIGINT) END WHEN l_ok AND (json_extract(l, '$."metro_code"') IS NOT NULL AND json_type(json_extract(l, '$."metro_code"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(l, '$."metro_code"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(l, '$."metro_code"') AS BIGINT) END ELSE CAST(NULL AS BIGINT) END AS metro_code,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."gmt"')) = 'OBJECT' AND json_extract(g, '$."gmt"."offset"') IS NOT NULL) THEN CASE WHEN json_type(json_extract(g, '$."gmt"."offset"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(g, '$."gmt"."offset"') AS BIGINT) END WHEN g_ok AND (json_extract(g, '$."gmt_offset"') IS NOT NULL AND json_type(json_extract(g, '$."gmt_offset"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(g, '$."gmt_offset"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(g, '$."gmt_offset"') AS BIGINT) END WHEN l_ok AND (json_type(json_extract(l, '$."gmt"')) = 'OBJECT' AND json_extract(l, '$."gmt"."offset"') IS NOT NULL) THEN CASE WHEN json_type(json_extract(l, '$."gmt"."offset"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(l, '$."gmt"."offset"') AS BIGINT) END WHEN l_ok AND (json_extract(l, '$."gmt_offset"') IS NOT NULL AND json_type(json_extract(l, '$."gmt_offset"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(l, '$."gmt_offset"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(l, '$."gmt_offset"') AS BIGINT) END ELSE CAST(NULL AS BIGINT) END AS gmt_offset,
        CASE WHEN g_ok AND (json_type(json_extract(g, '$."utc"')) = 'OBJECT' AND json_extract(g, '$."utc"."offset"') IS NOT NULL) THEN CASE WHEN json_type(json_extract(g, '$."utc"."offset"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(g, '$."utc"."offset"') AS BIGINT) END WHEN g_ok AND (json_extract(g, '$."utc_offset"') IS NOT NULL AND json_type(json_extract(g, '$."utc_offset"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(g, '$."utc_offset"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(g, '$."utc_offset"') AS BIGINT) END WHEN l_ok AND (json_type(json_extract(l, '$."utc"')) = 'OBJECT' AND json_extract(l, '$."utc"."offset"') IS NOT NULL) THEN CASE WHEN json_type(json_extract(l, '$."utc"."offset"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(l, '$."utc"."offset"') AS BIGINT) END WHEN l_ok AND (json_extract(l, '$."utc_offset"') IS NOT NULL AND json_type(json_extract(l, '$."utc_offset"')) <> 'OBJECT') THEN CASE WHEN json_type(json_extract(l, '$."utc_offset"')) IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(l, '$."utc_offset"') AS BIGINT) END ELSE CAST(NULL AS BIGINT) END AS utc_offset,
        CASE WHEN l_ok THEN NULL ELSE LOG END AS LOG,
        CASE WHEN g_ok THEN NULL ELSE GEO END AS GEO,
        source_file, received_at
    FROM payloads
),
