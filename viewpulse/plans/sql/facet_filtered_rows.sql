-- include: base
SELECT * FROM known
WHERE content_type_csv = 'video' AND country_name = 'United States' AND app_os = 'iOS'
