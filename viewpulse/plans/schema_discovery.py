"""Discovery of the columns and types that flattening produces.

Each row's payloads are flattened in place (no shuffle of entries by row).
Of entries with the same name only the last counts, GEO's after LOG's, so each
row contributes each name once, with the value that wins.  Entries are then counted per name, with partial
counts combined map-side, so only one small row per name and partition
shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.payload import accept_repeated_keys, flattened_entries, json_kind, last_of_each_name, parse_object


def _kind(value: Column) -> Column:
    """As :func:`json_kind`; whole numbers too long for a bigint are integers too."""
    return F.when(F.schema_of_variant(value).rlike(r"^DECIMAL\(\d+,0\)$"), "integer").otherwise(json_kind(value))


def discover_event_schema(records: DataFrame, payloads: tuple[str, str] = ("LOG", "GEO"),
                          outer: tuple[str, ...] = ("ANONID", "source_file", "received_at")) -> DataFrame:
    """``column_name, type, present, non_null`` for every flattened name, sorted by name."""
    accept_repeated_keys(records.sparkSession)
    first, last = payloads
    parsed = records.select(
        *[F.col(c) for c in outer], *[F.col(p) for p in payloads],
        *[parse_object(F.col(p)).alias(f"__{p}") for p in payloads])
    found = [flattened_entries(F.try_variant_get(F.col(f"__{p}"), "$", "map<string,variant>")) for p in (first, last)]
    # Entries are a column of their own before repeated names are looked for, which reads them several times.
    flattened = parsed.select(F.concat(*found).alias("entries"))
    entries = flattened.select(F.explode(last_of_each_name(F.col("entries"))).alias("e")).select(
        F.col("e.name").alias("column_name"), _kind(F.col("e.value")).alias("kind"))
    payload_stats = entries.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("kind") != "null").alias("non_null"),
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"))

    outer_types = dict(records.select(*outer).dtypes)
    fixed = parsed.agg(
        *[F.count(F.lit(1)).alias(f"present_{c}") for c in outer],
        *[F.count(F.col(c)).alias(f"non_null_{c}") for c in outer],
        *[F.count_if(F.col(f"__{p}").isNull()).alias(f"present_{p}") for p in payloads],
        *[F.count_if(F.col(f"__{p}").isNull() & F.col(p).isNotNull()).alias(f"non_null_{p}") for p in payloads])
    fixed_rows = fixed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(_sql_type(outer_types.get(c, "string"))).alias("type"),
                 F.col(f"present_{c}").alias("present"), F.col(f"non_null_{c}").alias("non_null"))
        for c in (*outer, *payloads)])).alias("r")).select("r.*")
    fixed_rows = fixed_rows.where(~F.col("column_name").isin(*payloads) | (F.col("present") > 0))

    kinds = F.col("kinds")
    numeric_only = F.forall(kinds, lambda k: k.isin("integer", "fraction"))
    type_name = (F.when(F.size(kinds) == 0, "string")
                 .when(F.array_contains(kinds, "text"), "string")
                 .when(numeric_only & F.array_contains(kinds, "fraction"), "double")
                 .when(numeric_only, "bigint")
                 .when(F.forall(kinds, lambda k: k == "boolean"), "boolean")
                 .when(F.forall(kinds, lambda k: k == "array"), "array")
                 .when(F.forall(kinds, lambda k: k == "struct"), "struct")
                 .otherwise("string"))
    from_payloads = payload_stats.where(~F.col("column_name").isin(*outer, *payloads)).select(
        "column_name", type_name.alias("type"), "present", "non_null")
    return from_payloads.unionByName(fixed_rows).orderBy("column_name")


def _sql_type(dtype: str) -> str:
    return {"string": "string", "timestamp": "timestamp", "bigint": "bigint", "double": "double"}.get(dtype, dtype)
