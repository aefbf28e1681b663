-- include: base
SELECT _ID, count(*) AS "rows", count(DISTINCT NAME) AS distinct_names
FROM talent GROUP BY _ID HAVING count(*) > 1
