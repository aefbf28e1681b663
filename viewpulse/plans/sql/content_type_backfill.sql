-- include: base
, per_type AS (
    SELECT content_id, content_type, count(*) AS n FROM named WHERE content_id IS NOT NULL GROUP BY 1, 2
)
SELECT content_id,
       arg_min(content_type, (-n, content_type)) FILTER (WHERE content_type IS NOT NULL) AS inferred_type,
       coalesce(sum(n) FILTER (WHERE content_type IS NULL), 0) AS null_type_events,
       coalesce(sum(n) FILTER (WHERE content_type IS NOT NULL), 0) AS typed_events
FROM per_type GROUP BY content_id
HAVING coalesce(sum(n) FILTER (WHERE content_type IS NULL), 0) > 0
