"""Tables whose parts are replaced without readers noticing.

New files never overwrite old ones.  A small manifest lists the folders that make up the table, and writing
the next manifest is what makes a change visible, all of it at once.  After a crash at any point the last
manifest still names complete files.  One writer at a time is expected; a second one that comes in between is refused.
Files of earlier versions stay until they are cleaned up from outside.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from viewpulse.sources.tables import _fs_and_path

_MANIFESTS = "_manifests"


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: a folder for each part, and what its writers noted."""

    version: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)


def latest_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """The current version of the table at ``path``; version 0 without parts where there is none."""
    fs, folder = _fs_and_path(spark, f"{path}/{_MANIFESTS}")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    versions = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")]
    if not versions:
        return Snapshot()
    stream = fs.open(_fs_and_path(spark, f"{path}/{_MANIFESTS}/{max(versions):012d}.json")[1])
    try:
        return Snapshot(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def read_snapshot(spark: SparkSession, path: str, snapshot: Snapshot, parts: list[str] | None = None) -> DataFrame | None:
    """The rows of a version, or of some of its parts; None where it has none of them."""
    folders = [f"{path}/{folder}" for part, folder in snapshot.parts.items() if parts is None or part in parts]
    return spark.read.parquet(*folders) if folders else None


def replace_parts(frame: DataFrame, path: str, by: str, old: Snapshot, notes: dict[str, int]) -> None:
    """Write ``frame`` as new files, a part for each value of its column ``by``, and publish them in place of the same parts of ``old``.

    Every task writes its rows of each part, so deal out small parts by ``by`` before.
    """
    spark, name = frame.sparkSession, f"data-{uuid.uuid4().hex}"
    frame.write.partitionBy(by).parquet(f"{path}/{name}")
    fs, written = _fs_and_path(spark, f"{path}/{name}")
    folders = [f.getPath().getName() for f in fs.listStatus(written) if f.isDirectory()]
    parts = {**old.parts, **{folder.partition("=")[2]: f"{name}/{folder}" for folder in folders}}
    text = json.dumps({"version": old.version + 1, "parts": parts, "notes": {**old.notes, **notes}})
    draft, target = (_fs_and_path(spark, f"{path}/{_MANIFESTS}/{n}")[1] for n in (f".{name}", f"{old.version + 1:012d}.json"))
    stream = fs.create(draft, False)
    stream.write(text.encode())
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another writer has changed the table at {path}")
