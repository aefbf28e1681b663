"""One function per report or job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder of source tables (see :mod:`viewpulse.plans.pipeline`).
Jobs that write tables do so in a fresh run folder under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.columns import CONTENT_COLUMNS, EVENT_FIELDS, PAYLOAD_COLUMNS
from viewpulse.functions.timestamps import parse_event_time, utc_date
from viewpulse.operators import cleaning, dashboard, insights as insight_ops, quality, related, viewers
from viewpulse.operators.mart import deduplicated_mart, engagement_partials, event_partials, finish_mart
from viewpulse.operators.mart import engagement_summary as build_mart
from viewpulse.operators.staging import named_events as conform_named
from viewpulse.plans import pipeline as P
from viewpulse.plans.schema_discovery import discover_event_schema as discover
from viewpulse.session import run_folder
from viewpulse.sources.changing_events import long_form, with_every_name
from viewpulse.sources.events import explode_dump_files, flatten_events, malformed_payload_flags
from viewpulse.sources.json_arrays import read_array_files
from viewpulse.sources.rosters import page_coverage, rejected_rows
from viewpulse.sources.tables import read_table, write_table

# --- ingest ---------------------------------------------------------------


def ingest_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten app event records and replace the raw events table with them."""
    path = f"{run_folder(spark, 'ingest-events')}/raw/app_events"
    write_table(P.flattened_events(spark, source_dir), path, "replace")
    return read_table(spark, path)


DUMP_COLUMNS = ["file_name", "ANONID", "event", "timestamp", "app_os", "content_id", "content_talent_id",
                "content_type", "content_duration", "city", "country_name", "LOG", "GEO"]


def load_event_files(spark: SparkSession, dumps: DataFrame, events_table: str, quarantine_table: str) -> DataFrame:
    """Append the records of whole JSON dump files to the raw events table.

    Files that are not exactly one JSON array are listed in the quarantine
    table instead.  Returns the appended rows (all flattened columns).
    """
    records, rejected = explode_dump_files(P.spread(dumps), keep=["file_name"])
    flat = flatten_events(records)
    write_table(rejected, quarantine_table, "append")
    write_table(flat, events_table, "append")
    return read_table(spark, events_table)


def ingest_event_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the event dump files; report the key columns of the appended rows."""
    run = run_folder(spark, "ingest-event-files")
    dumps = P.source_table(spark, source_dir, "event_dumps")
    loaded = load_event_files(spark, dumps, f"{run}/raw/dump_events", f"{run}/quarantine/dump_files")
    return loaded.select(*DUMP_COLUMNS)


def load_array_files(spark: SparkSession, paths: str | list[str], events_table: str, quarantine_table: str) -> DataFrame:
    """As :func:`load_event_files`, for files in storage of any size: each is read by many tasks."""
    records, rejected = read_array_files(spark, paths, ["ANONID", *PAYLOAD_COLUMNS])
    write_table(rejected, quarantine_table, "append")
    write_table(flatten_events(records.drop("file")), events_table, "append")
    return read_table(spark, events_table)


def ingest_changing_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write beta events to a table with a column for every key that occurs; report its values in long form."""
    path = f"{run_folder(spark, 'ingest-changing-events')}/raw/beta_events"
    table = with_every_name(P.spread(P.source_table(spark, source_dir, "beta_events")), "record_id")
    write_table(table, path, "replace")
    return long_form(spark.read.parquet(path), "record_id")


def ingest_talent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract roster rows from HTML pages and replace the raw talent table."""
    path = f"{run_folder(spark, 'ingest-talent')}/raw/talent"
    write_table(P.talent(spark, source_dir), path, "replace")
    return read_table(spark, path).select("page_id", "_ID", "NAME", "SHORT_NAME", "TYPE")


# --- mart and cleaning ------------------------------------------------------


def named_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.named(spark, source_dir)


def engagement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.mart(spark, source_dir)


def _distinct_records(spark: SparkSession, source_dir: str, fields: set[str]) -> DataFrame:
    """Event records flattened into ``fields``, with a key that repeated and re-delivered records share."""
    keyed = P.spread(P.app_events(spark, source_dir).select("ANONID", *PAYLOAD_COLUMNS, viewers.record_key("ANONID", *PAYLOAD_COLUMNS).alias("record_key")))
    return flatten_events(keyed, [f for f in EVENT_FIELDS if f[0] in fields])


def deduplicated_engagement_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a mart that counts each event record once, and fills missing content types from the same content."""
    run = run_folder(spark, "deduplicated-mart")
    records = _distinct_records(spark, source_dir, P.NAMED_EVENT_INPUTS)
    named = conform_named(records.drop("ANONID", *PAYLOAD_COLUMNS).distinct())
    write_table(event_partials(named), f"{run}/partials", "replace")
    mart = deduplicated_mart(read_table(spark, f"{run}/partials"), P.content_catalog(spark, source_dir), P.talent(spark, source_dir))
    write_table(mart, f"{run}/mart", "replace")
    return read_table(spark, f"{run}/mart")


def viewer_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'viewer-sessions')}/moments"
    events = viewers.viewer_events(_distinct_records(spark, source_dir, {"ANONID", "event", "timestamp", "content_id"}))
    write_table(viewers.moments(events), path, "replace")
    return viewers.join_pieces(read_table(spark, path))


def viewer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    fields = [f for f in EVENT_FIELDS if f[0] in ("ANONID", "event", "timestamp")]
    return viewers.viewer_retention(viewers.viewer_events(flatten_events(P.spread(P.app_events(spark, source_dir)), fields)))


def related_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten items for each that most of its viewers also saw, by events of any name."""
    fields = [f for f in EVENT_FIELDS if f[0] in ("ANONID", "event", "content_id")]
    events = flatten_events(P.spread(P.app_events(spark, source_dir)), fields)
    return related.related_content(events.where(F.col("event").isNotNull()))


def talent_page_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_coverage(P.source_table(spark, source_dir, "talent_pages"))


def clean_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.cleaned(spark, source_dir)


def quality_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.quality_row_counts(P.stored_mart(spark, source_dir))


def quality_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.quality_null_counts(P.cleaned(spark, source_dir))


def facet_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.facet_values(P.cleaned(spark, source_dir))


# --- dashboard --------------------------------------------------------------


def known_mart_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.filtered(spark, source_dir)


def facet_filtered_rows(spark: SparkSession, source_dir: str, talent: str = "All", content_type: str = "video",
                        country: str = "United States", os: str = "iOS") -> DataFrame:
    return dashboard.facet_filter(P.filtered(spark, source_dir), talent, content_type, country, os)


def summary_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.summary_kpis(P.filtered(spark, source_dir))


def summary_kpis_all_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.summary_kpis(P.cleaned(spark, source_dir))


def summary_kpis_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.summary_kpis_approx(P.filtered(spark, source_dir))


def weekly_kpi_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline KPIs of each week's own mart, compared with the week before."""
    week = F.trunc(utc_date(parse_event_time(F.col("timestamp"))), "week")
    named = P.named(spark, source_dir).withColumn("week", week).where(F.col("week").isNotNull())
    path = f"{run_folder(spark, 'weekly-mart')}/mart"
    write_table(engagement_partials(named, P.content_catalog(spark, source_dir), P.talent(spark, source_dir), "week"), path, "replace")
    mart = finish_mart(read_table(spark, path), "week")
    kpis = dashboard.summary_kpis(dashboard.known_rows(cleaning.clean_periods(mart, "week")), "week")
    return dashboard.weekly_growth(kpis, mart.select("week").distinct())


def talent_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.talent_stats(P.filtered(spark, source_dir))


def talent_content_count_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.talent_content_count_approx(P.filtered(spark, source_dir))


def talent_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.talent_efficiency(P.filtered(spark, source_dir))


def views_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.views_by(P.filtered(spark, source_dir), "country_name")


def views_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.views_by(P.filtered(spark, source_dir), "city")


def views_by_os(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.views_by(P.filtered(spark, source_dir), "app_os")


def views_by_os_and_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.views_by(P.filtered(spark, source_dir), "app_os", "content_type_csv")


def duration_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.duration_by_type(P.filtered(spark, source_dir))


def daily_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.daily_views(P.filtered(spark, source_dir))


def views_vs_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.views_vs_duration(P.filtered(spark, source_dir))


def sorted_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.sorted_detail(P.filtered(spark, source_dir))


def top_content(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_content(P.filtered(spark, source_dir))


def top_talent(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_groups(dashboard.talent_efficiency(P.filtered(spark, source_dir)), "talent_name",
                                "total_views")


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_groups(views_by_country(spark, source_dir), "country_name", "views")


def top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_groups(views_by_city(spark, source_dir), "city", "views")


def country_view_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.shares(top_countries(spark, source_dir).select("country_name", "views"))


def os_view_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.shares(views_by_os(spark, source_dir))


def dimension_breakdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.dimension_breakdowns(P.filtered(spark, source_dir))


# --- insights -----------------------------------------------------------------


def insight_top_content(spark: SparkSession, source_dir: str) -> DataFrame:
    return insight_ops.insight_top_content(P.filtered(spark, source_dir))


def insight_top_talent(spark: SparkSession, source_dir: str) -> DataFrame:
    return insight_ops.insight_top_talent(P.filtered(spark, source_dir))


def insight_top_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return insight_ops.insight_top_market(P.filtered(spark, source_dir))


def insight_platform_leader(spark: SparkSession, source_dir: str) -> DataFrame:
    return insight_ops.insight_platform_leader(P.filtered(spark, source_dir))


def insight_most_engaging(spark: SparkSession, source_dir: str) -> DataFrame:
    return insight_ops.insight_most_engaging(P.filtered(spark, source_dir))


def insights(spark: SparkSession, source_dir: str) -> DataFrame:
    return insight_ops.insights(P.filtered(spark, source_dir))


# --- data quality ---------------------------------------------------------------


def unparsed_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unparsed_timestamps(P.named(spark, source_dir))


def daily_named_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.daily_named_events(P.named(spark, source_dir))


def unmatched_content_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unmatched_ids(P.named(spark, source_dir), "content_id", P.content_catalog(spark, source_dir),
                                 "SHARE_URL")


def unmatched_talent_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unmatched_ids(P.named(spark, source_dir), "talent_id", P.talent(spark, source_dir), "_ID")


def duplicate_content_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_content_keys(P.content_catalog(spark, source_dir))


def duplicate_talent_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_talent_ids(P.talent(spark, source_dir))


def content_type_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.content_type_backfill(P.named(spark, source_dir))


def malformed_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write records whose LOG or GEO is not a JSON object to a quarantine table."""
    flagged = malformed_payload_flags(P.spread(P.app_events(spark, source_dir)))
    bad = flagged.where(F.col("bad_log") | F.col("bad_geo")).select(
        "source_file", "received_at", "ANONID", "LOG", "GEO", "bad_log", "bad_geo")
    path = f"{run_folder(spark, 'malformed-payloads')}/quarantine/malformed_payloads"
    write_table(bad, path, "replace")
    return read_table(spark, path)


def rejected_talent_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejected_rows(P.talent_table_rows(spark, source_dir))


def distinct_event_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.distinct_event_records(P.app_events(spark, source_dir))


def discover_event_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return discover(P.spread(P.app_events(spark, source_dir)))


# --- loads and writes ------------------------------------------------------------


def mart_after_repeated_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every raw table twice in append mode, then build the mart from them."""
    run = run_folder(spark, "repeated-loads")
    tables = {
        "events": P.flattened_events(spark, source_dir),
        "content": P.content_catalog(spark, source_dir).select(*CONTENT_COLUMNS),
        "talent": P.talent(spark, source_dir),
    }
    for name, frame in tables.items():
        for _ in range(2):
            write_table(frame, f"{run}/raw/{name}", "append")
    raw = {name: read_table(spark, f"{run}/raw/{name}") for name in tables}
    return build_mart(conform_named(raw["events"]), raw["content"], raw["talent"])


def write_if_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the catalogue in mode ``fail`` twice: the first creates, the second must refuse."""
    from viewpulse.sources.tables import TableNotEmptyError

    path = f"{run_folder(spark, 'write-if-empty')}/raw/content"
    content = P.content_catalog(spark, source_dir).select(*CONTENT_COLUMNS)
    write_table(content, path, "fail")
    try:
        write_table(content, path, "fail")
    except TableNotEmptyError:
        pass
    else:
        raise AssertionError("a second write in mode 'fail' must be refused")
    return read_table(spark, path)


def engagement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from viewpulse.plans.report import engagement_report as report

    return report(spark, P.stored_mart(spark, source_dir), run_folder(spark, "engagement-report"))


def export_filtered_csv(spark: SparkSession, source_dir: str, run_date: str = "20240601") -> DataFrame:
    from viewpulse.plans.export import export_filtered_csv as export

    folder = run_folder(spark, "export")
    return export(spark, P.filtered(spark, source_dir), folder, run_date)


__all__ = [name for name in dir() if not name.startswith("_")]
