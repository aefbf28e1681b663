SELECT SHARE_URL, TITLE, "TYPE", TAGS, TALENT, FRANCHISE, PUBLISHED_AT FROM content_catalog
