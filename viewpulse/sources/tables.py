"""Parquet tables in a folder, with the write modes the loaders use.

``append`` creates the table or adds rows; ``replace`` swaps its contents;
``fail`` writes only if the table is absent or empty and raises otherwise.
An unknown mode raises before anything is written.

Tables of the session's catalogue are replaced by name: their new contents are
written beside the old ones, and the name is then pointed at them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_MODES = ("append", "replace", "fail")


class TableNotEmptyError(RuntimeError):
    """Raised by mode ``fail`` when the target table already has rows."""


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table with committed files lives at ``path``, whether or not writers leave success markers."""
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path)) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(hadoop_path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path``, with the columns of all its files."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_table(frame: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``frame`` to the table at ``path`` with one of :data:`WRITE_MODES`."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    spark = frame.sparkSession
    exists = table_exists(spark, path)
    if mode == "replace":
        frame.write.mode("overwrite").parquet(path)
        return
    if mode == "fail" and exists and not read_table(spark, path).isEmpty():
        raise TableNotEmptyError(f"table at {path} already has rows")
    if exists:
        frame = _align(frame, read_table(spark, path))
    frame.write.mode("append").parquet(path)


def _align(frame: DataFrame, existing: DataFrame) -> DataFrame:
    """Match ``frame`` to the existing table's columns by name, padding with nulls."""
    have = set(frame.columns)
    cols = [F.col(f"`{f.name}`").cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
            for f in existing.schema.fields]
    extra = [F.col(f"`{c}`") for c in frame.columns if c not in set(existing.columns)]
    return frame.select(*cols, *extra)


def _quoted(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def write_contents(frame: DataFrame, name: str) -> str:
    """Write what the table ``name`` is to hold to a new folder of the warehouse, without touching the table."""
    location = f"{frame.sparkSession.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name.replace('`', '')}.versions/{uuid.uuid4().hex}"
    frame.write.parquet(location)
    return location


def point_table(spark: SparkSession, name: str, location: str) -> None:
    """Let the table ``name`` (``table`` or ``database.table``) hold the Parquet files at ``location``; it is created if need be."""
    place = location.replace("\\", "\\\\").replace("'", "\\'")
    schema = spark.read.parquet(location).schema
    if spark.catalog.tableExists(name) and spark.table(name).schema == schema:
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{place}'")
        spark.catalog.refreshTable(name)
        return
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")
    spark.sql(f"CREATE TABLE {_quoted(name)} USING parquet LOCATION '{place}'")
