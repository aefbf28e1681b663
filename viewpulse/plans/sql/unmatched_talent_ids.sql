-- include: base
SELECT talent_id, count(*) AS events FROM named
WHERE talent_id IS NOT NULL AND talent_id NOT IN (SELECT _ID FROM talent WHERE _ID IS NOT NULL)
GROUP BY talent_id
