-- include: base
SELECT row_number() OVER (ORDER BY views DESC, app_os ASC NULLS LAST, content_id ASC NULLS LAST, title ASC NULLS LAST,
           content_type ASC NULLS LAST, talent_name ASC NULLS LAST, country_name ASC NULLS LAST, city ASC NULLS LAST,
           avg_duration_seconds ASC NULLS LAST, first_seen ASC NULLS LAST, last_seen ASC NULLS LAST) AS position,
       app_os, content_id, title, content_type, talent_name, country_name, city, views, avg_duration_seconds,
       first_seen, last_seen, content_type_csv
FROM known
