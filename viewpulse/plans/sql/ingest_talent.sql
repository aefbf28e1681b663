-- include: base
SELECT page_id, _ID, NAME, SHORT_NAME, "TYPE" FROM talent
