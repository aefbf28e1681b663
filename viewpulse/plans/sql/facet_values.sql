-- include: base
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position
FROM (
    SELECT DISTINCT 'talent_name' AS facet, talent_name AS value FROM clean WHERE talent_name IS NOT NULL
    UNION SELECT DISTINCT 'content_type_csv', content_type_csv FROM clean WHERE content_type_csv IS NOT NULL
    UNION SELECT DISTINCT 'country_name', country_name FROM clean WHERE country_name IS NOT NULL
    UNION SELECT DISTINCT 'app_os', app_os FROM clean WHERE app_os IS NOT NULL
)
