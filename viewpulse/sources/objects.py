"""Whole stored objects (files) as bytes, for later parsing."""

from __future__ import annotations

from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_objects(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """One row per file under ``root``: ``path`` relative to the root, ``length``, ``content``.

    Works for any Hadoop-compatible URI (``file://``, ``s3a://``, ``gs://``)
    given the connector.  Nothing is decoded or split; each file is one row.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(root)
    qualified_root = _qualified(spark, root)
    relative = F.expr(f"substring(path, {len(qualified_root) + 2})")
    found = files.select(relative.alias("path"), F.col("length"), F.col("content"))
    # File scans skip zero-length files; list those from file metadata instead.
    empty = empty_files(spark, root, pattern)
    if not empty:
        return found
    extra = spark.createDataFrame([(p[len(qualified_root) + 1:], 0, bytearray()) for p in empty], "path string, length bigint, content binary")
    return found.unionByName(extra)


def empty_files(spark: SparkSession, root: str, pattern: str | None = None) -> list[str]:
    """Paths of the zero-length files under ``root`` whose names match ``pattern``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listing = fs.listFiles(hadoop_path, True)
    out: list[str] = []
    while listing.hasNext():
        status = listing.next()
        name = status.getPath().getName()
        if status.getLen() == 0 and not name.startswith((".", "_")) and fnmatch(name, pattern or "*"):
            out.append(status.getPath().toString())
    return out


def _qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString().rstrip("/")
