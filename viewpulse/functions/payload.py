"""Expressions over JSON payload text held in a string column.

A payload is parsed once into Spark's binary ``VARIANT`` form; keys are then
read with ``try_variant_get``, which tells a JSON ``null`` (a variant null,
not SQL NULL) from a missing key (SQL NULL).  That distinction drives the
override rule between payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

END_MARK = "end of payload"
_ENTRIES = "array<struct<name: string, value: variant>>"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse objects that repeat a key, of which the last value counts; by default they are invalid."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_value(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON value, else NULL.

    The parser stops after the first value.  Putting the text into an array before a mark shows
    whether it holds anything else.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    ended = F.try_variant_get(framed, "$[1]", "string") == END_MARK
    return F.when(ended, F.try_variant_get(framed, "$[0]", "variant"))


def parse_object(text: Column) -> Column:
    """The payload as a VARIANT when it is valid JSON holding an object, else NULL."""
    return F.when(text.rlike(r"^\s*\{"), parse_value(text))


def parse_array(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON array, else NULL."""
    return F.when(text.rlike(r"^\s*\["), parse_value(text))


def _path(*keys: str) -> str:
    escaped = [k.replace("\\", "\\\\").replace('"', '\\"') for k in keys]
    return "$" + "".join(f'["{k}"]' for k in escaped)


def get_raw(payload: Column, *keys: str) -> Column:
    """The value at the key path as a VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(payload, _path(*keys), "variant")


def is_object_value(value: Column) -> Column:
    """True when a VARIANT value is a JSON object."""
    return F.startswith(F.schema_of_variant(value), F.lit("OBJECT"))


def is_number_value(value: Column) -> Column:
    """True when a VARIANT value is a JSON number."""
    kind = F.schema_of_variant(value)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | F.startswith(kind, F.lit("DECIMAL"))


def flattened_candidates(name: str) -> list[tuple[str, ...]]:
    """Key paths that flatten to column ``name``.

    ``name`` itself as a top-level key, and every split ``k_s`` at an
    underscore as key ``s`` inside an object under key ``k``.
    """
    paths: list[tuple[str, ...]] = [(name,)]
    for i, ch in enumerate(name):
        if ch == "_" and 0 < i < len(name) - 1:
            paths.append((name[:i], name[i + 1:]))
    return paths


def flattened_entries(top: Column) -> Column:
    """``[(name, value)]`` of a map from keys to VARIANT values, objects flattened one level deep; none for NULL."""

    def expand(entry: Column) -> Column:
        inner = F.try_variant_get(entry["value"], "$", "map<string,variant>")
        nested = F.transform(F.map_entries(inner), lambda sub: F.struct(F.concat(entry["key"], F.lit("_"), sub["key"]).alias("name"), sub["value"].alias("value")))
        single = F.array(F.struct(entry["key"].alias("name"), entry["value"].alias("value")))
        return F.when(is_object_value(entry["value"]), nested).otherwise(single)

    return F.coalesce(F.flatten(F.transform(F.map_entries(top), expand)), F.array().cast(_ENTRIES))


def last_of_each_name(entries: Column) -> Column:
    """``entries`` without those whose name comes again later."""
    names = F.transform(entries, lambda e: e["name"])
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["name"]))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last)


def json_kind(value: Column) -> Column:
    """What a VARIANT is in JSON: null, text, boolean, integer, fraction, array or struct."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", "null").when(kind == "STRING", "text").when(kind == "BOOLEAN", "boolean")
            .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when(kind.isin("DOUBLE", "FLOAT") | F.startswith(kind, F.lit("DECIMAL")), "fraction")
            .when(F.startswith(kind, F.lit("ARRAY")), "array").when(F.startswith(kind, F.lit("OBJECT")), "struct").otherwise("text"))
