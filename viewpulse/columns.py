"""Column names, types and fill labels shared by the jobs."""

from __future__ import annotations

# Flattened event columns and their types, in output order.  Names come from
# flattening the LOG and GEO payloads one level deep (``{"app": {"os": ..}}``
# gives ``app_os``).
EVENT_FIELDS: list[tuple[str, str]] = [
    ("ANONID", "string"),
    ("event", "string"),
    ("type", "string"),
    ("source", "string"),
    ("sha1", "string"),
    ("timestamp", "string"),
    ("app_os", "string"),
    ("app_title", "string"),
    ("app_version", "string"),
    ("page_title", "string"),
    ("content_id", "string"),
    ("content_talent_id", "string"),
    ("content_brand_id", "string"),
    ("content_type", "string"),
    ("content_duration", "string"),
    ("city", "string"),
    ("region", "string"),
    ("continent", "string"),
    ("country_name", "string"),
    ("country_code", "string"),
    ("country_code3", "string"),
    ("postal_code", "string"),
    ("conn_speed", "string"),
    ("conn_type", "string"),
    ("proxy_type", "string"),
    ("proxy_description", "string"),
    ("as_name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("as_number", "bigint"),
    ("area_code", "bigint"),
    ("metro_code", "bigint"),
    ("gmt_offset", "bigint"),
    ("utc_offset", "bigint"),
]

# Payload columns that hold JSON text, in precedence order: a key in a later
# payload overrides the same key in an earlier one and in the outer record.
PAYLOAD_COLUMNS: list[str] = ["LOG", "GEO"]

# Raw event record columns as they arrive in landing files.
RAW_EVENT_COLUMNS: list[str] = ["ANONID", "LOG", "GEO", "source_file", "received_at"]

# Columns of the raw content catalogue, all text.
CONTENT_COLUMNS: list[str] = [
    "SHARE_URL", "TITLE", "TYPE", "TAGS", "TALENT", "FRANCHISE", "PUBLISHED_AT",
]

# Columns of a roster row extracted from HTML, all text.
TALENT_COLUMNS: list[str] = ["_ID", "NAME", "SHORT_NAME", "TYPE"]

# The mart's grouping dimensions and measures.
MART_DIMENSIONS: list[str] = [
    "content_id", "TITLE", "content_type_csv", "content_type", "talent_name",
    "talent_type", "country_name", "city", "app_os",
]
MART_MEASURES: list[str] = ["views", "avg_duration_seconds", "first_seen", "last_seen"]
MART_COLUMNS: list[str] = MART_DIMENSIONS + MART_MEASURES

# Labels that replace nulls when the mart is cleaned for the dashboard.
FILL_LABELS: dict[str, str] = {
    "app_os": "Unknown",
    "content_id": "Unknown",
    "title": "Untitled Content",
    "content_type": "Unknown",
    "talent_name": "Unknown Talent",
    "country_name": "Unknown Country",
    "city": "Unknown City",
}

# The cleaned mart, in column order.
CLEAN_COLUMNS: list[str] = [
    "app_os", "content_id", "title", "content_type", "talent_name", "country_name",
    "city", "views", "avg_duration_seconds", "first_seen", "last_seen", "content_type_csv",
]

# Dimensions the dashboard breaks views down by, with the label that marks an
# unknown value in each.
BREAKDOWN_DIMENSIONS: list[tuple[str, str]] = [
    ("talent_name", "Unknown Talent"),
    ("country_name", "Unknown Country"),
    ("city", "Unknown City"),
    ("app_os", "Unknown"),
    ("content_type_csv", "Unknown"),
]

# Facets offered as filter choices.
FACETS: list[str] = ["talent_name", "content_type_csv", "country_name", "app_os"]
