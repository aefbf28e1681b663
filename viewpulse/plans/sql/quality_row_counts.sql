-- include: base
SELECT count(*) AS original_rows,
       count(*) FILTER (WHERE coalesce(views, 0) >= 0) AS clean_rows,
       count(*) - count(*) FILTER (WHERE coalesce(views, 0) >= 0) AS rows_removed,
       CASE WHEN count(*) > 0
            THEN (count(*) - count(*) FILTER (WHERE coalesce(views, 0) >= 0)) / count(*) * 100 END AS pct_removed
FROM mart
