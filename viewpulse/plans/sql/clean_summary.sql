-- include: base
SELECT * FROM clean
