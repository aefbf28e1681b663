-- include: base
SELECT * FROM named
