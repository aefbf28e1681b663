-- include: base
SELECT content_id, count(*) AS events FROM named
WHERE content_id IS NOT NULL AND content_id NOT IN (SELECT SHARE_URL FROM content_catalog WHERE SHARE_URL IS NOT NULL)
GROUP BY content_id
