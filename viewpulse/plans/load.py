"""The load jobs: raw tables, staging views, and a full rebuild of the mart.

Every raw table is replaced on each run (not appended), so a rerun over the
same inputs leaves every table with the same rows.  :func:`load_storage_folder` starts from
the files as they were delivered and fills tables that the caller names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.columns import CONTENT_COLUMNS, PAYLOAD_COLUMNS, TALENT_COLUMNS
from viewpulse.operators.mart import engagement_summary
from viewpulse.operators.staging import named_events, stage_content, stage_events, stage_talent
from viewpulse.sources.catalogue import read_csv_text
from viewpulse.sources.events import flatten_events
from viewpulse.sources.json_arrays import read_array_files
from viewpulse.sources.objects import empty_files
from viewpulse.sources.rosters import extract_table_rows, roster_rows
from viewpulse.sources.tables import point_table, read_table, write_contents, write_table


def load_raw_tables(spark: SparkSession, events: DataFrame, catalogue_csv: str, pages: DataFrame,
                    warehouse: str, mode: str = "replace") -> dict[str, str]:
    """Write the raw events, content and talent tables; return their paths."""
    paths = {name: f"{warehouse}/raw/{name}" for name in ("events", "content", "talent")}
    write_table(flatten_events(events), paths["events"], mode)
    write_table(read_csv_text(spark, catalogue_csv).select(*CONTENT_COLUMNS), paths["content"], mode)
    write_table(roster_rows(extract_table_rows(pages)), paths["talent"], mode)
    return paths


def publish_staging_views(spark: SparkSession, paths: dict[str, str], prefix: str = "stg_") -> dict[str, str]:
    """Publish the staging views over the raw tables; return the view names."""
    views = {"events": f"{prefix}events", "content": f"{prefix}content", "talent": f"{prefix}talent"}
    stage_events(read_table(spark, paths["events"])).createOrReplaceTempView(views["events"])
    stage_content(read_table(spark, paths["content"])).createOrReplaceTempView(views["content"])
    stage_talent(read_table(spark, paths["talent"])).createOrReplaceTempView(views["talent"])
    return views


def rebuild_mart(spark: SparkSession, views: dict[str, str], mart_path: str) -> DataFrame:
    """Rebuild the mart table in full from the staging views."""
    mart = engagement_summary(named_events(spark.table(views["events"])), spark.table(views["content"]),
                              spark.table(views["talent"]))
    write_table(mart, mart_path, "replace")
    return read_table(spark, mart_path)


def run_engagement_load(spark: SparkSession, events: DataFrame, catalogue_csv: str, pages: DataFrame,
                        warehouse: str, view_prefix: str = "stg_") -> DataFrame:
    """Load all three inputs, publish staging views and rebuild the mart; return the mart."""
    paths = load_raw_tables(spark, events, catalogue_csv, pages, warehouse)
    views = publish_staging_views(spark, paths, view_prefix)
    return rebuild_mart(spark, views, f"{warehouse}/mart/engagement_summary")


@dataclass(frozen=True)
class TableNames:
    """Names of the tables that a load fills, as ``table`` or ``database.table``."""

    events: str = "raw_events"
    content: str = "raw_content"
    talent: str = "raw_talent"
    mart: str = "engagement_summary"
    rejected: str = "rejected_dump_files"


def load_storage_folder(spark: SparkSession, folder: str, names: TableNames = TableNames()) -> DataFrame:
    """Replace the raw tables with what the files in ``folder`` hold, and rebuild the mart from them; return the mart.

    Event dumps are ``*.json``, catalogue exports ``*.csv``, rosters ``*.html``, at any depth.  A dump that is not exactly one JSON array adds
    no rows and is listed in the table of rejected files.  All tables are written before the first name is pointed at its new contents,
    so a run that fails leaves every table as it was, and a rerun leaves the same rows.
    """
    records, rejected = read_array_files(spark, folder, ["ANONID", *PAYLOAD_COLUMNS], "*.json")
    empty = spark.createDataFrame([(name,) for name in empty_files(spark, folder, "*.json")], "file string")
    pages = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.html").option("wholetext", "true").text(folder)
             .select(F.xxhash64("_metadata.file_path").alias("page_id"), F.col("value").alias("html")))
    contents = {
        names.events: write_contents(flatten_events(records.drop("file")), names.events),
        names.content: write_contents(read_csv_text(spark, folder, "*.csv").select(*CONTENT_COLUMNS), names.content),
        names.talent: write_contents(roster_rows(extract_table_rows(pages)).select(*TALENT_COLUMNS), names.talent),
        names.rejected: write_contents(rejected.union(empty), names.rejected),
    }
    events, content, talent = (spark.read.parquet(contents[n]) for n in (names.events, names.content, names.talent))
    contents[names.mart] = write_contents(engagement_summary(named_events(events), content, talent), names.mart)
    for name, location in contents.items():
        point_table(spark, name, location)
    return spark.table(names.mart)
