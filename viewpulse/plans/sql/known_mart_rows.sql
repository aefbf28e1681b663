-- include: base
SELECT * FROM known
