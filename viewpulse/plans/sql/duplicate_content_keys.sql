SELECT SHARE_URL, count(*) AS "rows",
       count(DISTINCT (SHARE_URL, TITLE, "TYPE", TAGS, TALENT, FRANCHISE, PUBLISHED_AT)) AS distinct_rows,
       count(DISTINCT TITLE) AS distinct_titles
FROM content_catalog WHERE SHARE_URL IS NOT NULL
GROUP BY SHARE_URL HAVING count(*) > 1
