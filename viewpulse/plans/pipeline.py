"""Wiring of the source tables into the mart and the cleaned mart.

Source tables live in one folder as ``<name>.parquet``: ``app_events``,
``event_dumps``, ``content_catalog`` and ``talent_pages``.  Everything here
is lazy; callers decide what to materialise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators.cleaning import clean_summary
from viewpulse.columns import EVENT_FIELDS
from viewpulse.session import run_folder
from viewpulse.operators.dashboard import known_rows
from viewpulse.operators.mart import engagement_summary
from viewpulse.operators.staging import named_events
from viewpulse.sources.events import flatten_events
from viewpulse.sources.rosters import extract_table_rows, roster_rows
from viewpulse.sources.tables import table_exists, write_table

MART_TABLE = "engagement_summary"
PARSE_TASKS = "viewpulse.parse.tasks"


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The source table ``name`` in ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def spread(frame: DataFrame) -> DataFrame:
    """Raw records, dealt to as many tasks as the session's ``viewpulse.parse.tasks`` says before they are parsed.

    Set it where the input is a few files that cannot be split.  Unset, the
    records stay in the splits that they are read in.
    """
    tasks = frame.sparkSession.conf.get(PARSE_TASKS, None)
    return frame.repartition(int(tasks)) if tasks else frame


def app_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "app_events")


def flattened_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw event records flattened into the wide raw events table."""
    return flatten_events(spread(app_events(spark, source_dir)))


def content_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "content_catalog")


def talent_table_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every considered table row of the roster pages."""
    return extract_table_rows(spread(source_table(spark, source_dir, "talent_pages")))


def talent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows extracted from the HTML pages (``page_id`` plus four text columns)."""
    return roster_rows(talent_table_rows(spark, source_dir))


# Flattened fields that named events read; flattening only these keeps the
# per-row lookups to what the mart needs.
NAMED_EVENT_INPUTS = {"event", "content_id", "content_talent_id", "proxy_description", "content_type",
                      "country_name", "city", "timestamp", "app_os", "content_duration"}


def named(spark: SparkSession, source_dir: str) -> DataFrame:
    fields = [f for f in EVENT_FIELDS if f[0] in NAMED_EVENT_INPUTS]
    return named_events(flatten_events(spread(app_events(spark, source_dir)), fields))


def mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return engagement_summary(named(spark, source_dir), content_catalog(spark, source_dir),
                              talent(spark, source_dir))


def publish_mart(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Build the mart and replace the one stored in ``target_dir``, from which every report can then be made."""
    built, path = mart(spark, source_dir), f"{target_dir.rstrip('/')}/{MART_TABLE}.parquet"
    write_table(built, path, "replace")
    return spark.read.schema(built.schema).parquet(path)


def stored_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart stored in ``source_dir``, or one built from the source tables there and stored for this run.

    Reports read the mart several times in one plan (the overall mean used
    for imputation, the time-column choice, shares of totals); each of those
    reads takes only its columns from the stored table.
    """
    if table_exists(spark, f"{source_dir.rstrip('/')}/{MART_TABLE}.parquet"):
        return source_table(spark, source_dir, MART_TABLE)
    return publish_mart(spark, source_dir, run_folder(spark, "mart"))


def cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_summary(stored_mart(spark, source_dir))


def filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned mart after the dashboard's default filter."""
    return known_rows(cleaned(spark, source_dir))
