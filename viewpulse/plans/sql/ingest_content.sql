SELECT coalesce(SHARE_URL, '') AS SHARE_URL, coalesce(TITLE, '') AS TITLE, coalesce("TYPE", '') AS "TYPE",
       coalesce(TAGS, '') AS TAGS, coalesce(TALENT, '') AS TALENT, coalesce(FRANCHISE, '') AS FRANCHISE,
       coalesce(PUBLISHED_AT, '') AS PUBLISHED_AT
FROM content_catalog
