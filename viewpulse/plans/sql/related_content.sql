-- include: flat_events
seen AS (
    SELECT DISTINCT ANONID, content_id FROM flat
    WHERE event IS NOT NULL AND ANONID IS NOT NULL AND content_id IS NOT NULL
),
audiences AS (SELECT content_id, count(*) AS viewers FROM seen GROUP BY content_id),
pairs AS (
    SELECT a.content_id, b.content_id AS related_id, count(*) AS shared_viewers
    FROM seen a JOIN seen b ON a.ANONID = b.ANONID AND a.content_id <> b.content_id
    GROUP BY ALL
),
scored AS (
    SELECT p.*, shared_viewers / (a.viewers + b.viewers - shared_viewers) AS similarity
    FROM pairs p JOIN audiences a ON a.content_id = p.content_id JOIN audiences b ON b.content_id = p.related_id
)
SELECT content_id,
    row_number() OVER (PARTITION BY content_id ORDER BY similarity DESC, shared_viewers DESC, related_id) AS position,
    related_id, shared_viewers, similarity
FROM scored
QUALIFY position <= 10
