"""Staging and conforming of the three raw tables.

Staging keeps the columns later steps read, under their raw names;
conforming renames them to the mart's vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.columns import CONTENT_COLUMNS, EVENT_FIELDS, TALENT_COLUMNS

# Event columns published by the staging view (the flattened fields).
STAGED_EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]


def stage_events(raw_events: DataFrame) -> DataFrame:
    """The staged events view: flattened event columns only."""
    return raw_events.select(*STAGED_EVENT_COLUMNS)


def stage_content(raw_content: DataFrame) -> DataFrame:
    """The staged content view: the seven catalogue columns."""
    return raw_content.select(*CONTENT_COLUMNS)


def stage_talent(raw_talent: DataFrame) -> DataFrame:
    """The staged talent view: the four roster columns."""
    return raw_talent.select(*TALENT_COLUMNS)


def named_events(events: DataFrame) -> DataFrame:
    """Conformed event rows feeding the mart: events that have a name.

    ``duration_seconds`` is ``content_duration`` cast strictly to double
    (ANSI cast), so non-numeric text fails the job instead of turning NULL.
    """
    return events.where(F.col("event").isNotNull()).select(
        F.col("content_id"),
        F.col("content_talent_id").alias("talent_id"),
        "proxy_description", "content_type", "country_name", "city", "timestamp", "event", "app_os",
        F.col("content_duration").cast("double").alias("duration_seconds"),
    )


def conform_content(content: DataFrame) -> DataFrame:
    """Catalogue rows keyed by ``content_id`` with title and catalogue type."""
    return content.select(
        F.col("SHARE_URL").alias("content_id"), F.col("TITLE"), F.col("TYPE").alias("content_type_csv"),
    )


def conform_talent(talent: DataFrame) -> DataFrame:
    """Roster rows keyed by ``talent_id`` with name and type."""
    return talent.select(
        F.col("_ID").alias("talent_id"), F.col("NAME").alias("talent_name"), F.col("TYPE").alias("talent_type"),
    )
