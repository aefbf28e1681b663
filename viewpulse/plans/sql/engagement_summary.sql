-- include: base
SELECT * FROM mart
