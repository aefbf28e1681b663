"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
MOST_BUCKETS = 50_000


def word_count(text: Column) -> Column:
    """Number of words (runs of characters other than space and tab to carriage return); null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def unit_interval(*values: Column) -> Column:
    """A repeatable pseudorandom number in (0, 1] for each distinct combination of values."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 11) + 1) / F.lit(float(1 << 53))


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored_by(frame: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Like :func:`stored`, in buckets by ``key``: grouping by it then moves no rows.

    The session's catalogue only knows the table until it has been opened; the files stay.
    """
    spark, table = frame.sparkSession, f"stored_{uuid4().hex}"
    frame.write.bucketBy(min(buckets, MOST_BUCKETS), key).option("path", run_folder(spark, name)).saveAsTable(table, format="parquet")
    opened = spark.table(table)
    opened.schema
    spark.sql(f"DROP TABLE {table}")
    return opened


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the session's shared folder and read back, which cuts its lineage."""
    spark = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
