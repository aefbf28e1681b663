"""Event records whose payload keys change from one app build to the next.

No list of columns is given: every name that occurs in a payload becomes a column.  Each record is first
merged into one JSON object, stored once; the names and their kinds are then counted, and a second pass writes the
table with typed columns.  Only the list of names comes to the driver, as it does with any table's schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.columns import PAYLOAD_COLUMNS
from viewpulse.functions.payload import accept_repeated_keys, flattened_entries, json_kind, last_of_each_name, parse_object
from viewpulse.session import run_folder

NAME = "payload_name"  # column metadata: the name as payloads spell it
_COLUMN_TYPES = {frozenset({"text"}): "STRING", frozenset({"boolean"}): "BOOLEAN", frozenset({"integer"}): "BIGINT",
                 frozenset({"fraction"}): "DOUBLE", frozenset({"integer", "fraction"}): "DOUBLE", frozenset(): "STRING"}


def merged_records(records: DataFrame, key: str, payloads: list[str] | None = None) -> DataFrame:
    """``key`` and ``record``: one object with every name of the payloads and of the other columns.

    Objects are flattened one level deep.  Of equal names the last counts: later payloads go before earlier ones, and
    those before other columns.  A payload that is no JSON object stays as text under its column's name.
    """
    accept_repeated_keys(records.sparkSession)
    payloads = payloads or PAYLOAD_COLUMNS
    entry = lambda name, text: F.struct(F.lit(name).alias("name"), text.cast("string").cast("variant").alias("value"))
    outer = [entry(c, F.col(c)) for c in records.columns if c != key and c not in payloads]
    # Whether a payload is an object, and then all entries, are columns of their own, as what follows reads them several times.
    parsed = records.select("*", *[parse_object(F.col(p)).isNotNull().alias(f"__object_{p}") for p in payloads])
    raw = [entry(p, F.when(~F.col(f"__object_{p}"), F.col(p))) for p in payloads]
    found = [F.when(F.col(f"__object_{p}"), flattened_entries(F.from_json(p, "map<string,variant>"))) for p in payloads]
    given = F.filter(F.array(*outer, *raw), lambda e: e["value"].isNotNull())
    entries = F.concat(given, *[F.coalesce(f, F.array().cast("array<struct<name:string,value:variant>>")) for f in found])
    flattened = parsed.select(key, entries.alias("__entries"))
    return flattened.select(key, F.to_variant_object(F.map_from_entries(last_of_each_name(F.col("__entries")))).alias("record"))


def _named_values(record: Column) -> Column:
    return F.explode(F.try_variant_get(record, "$", "map<string,variant>")).alias("name", "value")


def column_names(names: list[str], taken: str) -> dict[str, str]:
    """A column for each name.  Names that Spark would take for the same column, or for ``taken``, get underscores appended."""
    used, columns = {taken.lower()}, {}
    for name in sorted(names):
        column = name or "_"
        while column.lower() in used:
            column += "_"
        used.add(column.lower())
        columns[name] = column
    return columns


def with_every_name(records: DataFrame, key: str, payloads: list[str] | None = None) -> DataFrame:
    """``key`` and one column for every name that occurs in ``records``, even in a single one.

    A column has the type of its values (text, boolean, bigint or double); where kinds mix, or values are lists or objects, it is a
    VARIANT, which keeps each value as it was.
    """
    spark, folder = records.sparkSession, run_folder(records.sparkSession, "changing-events")
    merged_records(records, key, payloads).write.parquet(folder)
    merged = spark.read.parquet(folder)
    kinds: dict[str, set[str]] = {}
    for row in merged.select(_named_values(F.col("record"))).select("name", json_kind(F.col("value")).alias("kind")).distinct().collect():
        kinds.setdefault(row["name"], set()).update({row["kind"]} - {"null"})
    columns = column_names(list(kinds), key)
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    types = ", ".join(f"{quoted(f'c{i}')}: {_COLUMN_TYPES.get(frozenset(kinds[name]), 'VARIANT')}" for i, name in enumerate(columns))
    if not columns:
        return merged.select(key)
    # Struct fields are looked up by their exact names, so those are replaced by numbers only afterwards.
    typed = types
    for i, name in enumerate(columns):
        typed = typed.replace(f"`c{i}`: ", f"{quoted(name)}: ", 1)
    read = merged.select(key, F.try_variant_get("record", "$", f"STRUCT<{typed}>").cast(f"STRUCT<{types}>").alias("values"))
    return read.select(key, *[F.col(f"values.c{i}").alias(column, metadata={NAME: name}) for i, (name, column) in enumerate(columns.items())])


def long_form(table: DataFrame, key: str) -> DataFrame:
    """One row for each value that is not null: ``key, column_name, kind, text_value, number_value, json_value``.

    ``kind`` is text, number, boolean or json; text and booleans are in ``text_value``, lists and objects in ``json_value``.
    """
    fields = [f for f in table.schema.fields if f.name != key]
    if not fields:
        return table.sparkSession.createDataFrame([], f"{key} {table.schema[key].dataType.simpleString()}, column_name string, kind string, text_value string, number_value double, json_value string")
    values = F.to_variant_object(F.struct(*[F.col(f"`{f.name.replace('`', '``')}`").alias(f"c{i}") for i, f in enumerate(fields)]))
    names = F.lit([f.metadata.get(NAME, f.name) for f in fields])
    kind = F.col("kind")
    return (table.select(key, _named_values(values)).withColumn("kind", json_kind(F.col("value"))).where(kind != "null")
            .withColumn("kind", F.when(kind.isin("integer", "fraction"), "number").when(kind.isin("array", "struct"), "json").otherwise(kind))
            .select(key, F.get(names, F.substring("name", 2, 9).cast("int")).alias("column_name"), "kind",
                    F.when(kind.isin("text", "boolean"), F.try_variant_get("value", "$", "string")).alias("text_value"),
                    F.when(kind == "number", F.try_variant_get("value", "$", "double")).alias("number_value"),
                    F.when(kind == "json", F.to_json("value")).alias("json_value")))
