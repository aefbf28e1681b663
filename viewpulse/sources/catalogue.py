"""Content catalogue exports in CSV.

Reading keeps every value as text exactly as exported: quoted fields may
hold commas, doubled quotes and line breaks, surrounding spaces are kept and
no type is inferred.  An empty field (null or empty string) reads back as
the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reader options: RFC 4180 quoting with doubled quotes, records spanning
# lines, whitespace kept, everything text.
CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

# Writer options that produce the same dialect: quote only where needed,
# double inner quotes, null as an empty field, whitespace kept.
CSV_WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def read_csv_text(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Read a CSV export (file or folder of part files) with every column as text.

    With a ``pattern``, all files in the folder and below whose names match it are read.

    Multi-line records make a file unsplittable, so parallelism is per file;
    exports written as several part files read in parallel.
    """
    within = {"pathGlobFilter": pattern, "recursiveFileLookup": "true"} if pattern else {}
    frame = spark.read.options(**CSV_READ_OPTIONS, **within).csv(path)
    return frame.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in frame.columns])


def write_csv_text(frame: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``frame`` as CSV part files in the dialect :func:`read_csv_text` reads."""
    frame.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
