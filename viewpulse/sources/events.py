"""Flattening of raw event records whose LOG and GEO columns hold JSON text.

Each payload is parsed once per row.  A payload that parses to a JSON object
contributes its keys as columns (objects one level deep become ``key_sub``
columns) and its own column becomes NULL; any other payload (NULL, invalid
JSON, an array or a scalar) stays as raw text in its column.  On a name
clash GEO beats LOG and LOG beats the outer record, decided by whether the
key is present, so an explicit JSON null wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.columns import EVENT_FIELDS, PAYLOAD_COLUMNS
from viewpulse.functions.payload import (
    accept_repeated_keys,
    flattened_candidates,
    get_raw,
    is_number_value,
    is_object_value,
    parse_object,
    parse_value,
)
from viewpulse.session import run_folder
from viewpulse.sources.json_arrays import array_elements

_PARSED = "__payload_{}"
_PRESENT = "__present_{}"
_TYPED = "__typed_{}"


def _checked(raw: Column, typed: Column, data_type: str) -> Column:
    """Numeric columns take JSON numbers only; text columns take any value."""
    if data_type == "string":
        return typed
    return F.when(typed.isNotNull() & is_number_value(raw), typed)


def _lookup_structs(fields: list[tuple[str, str]]) -> tuple[str, str, dict[tuple[str, ...], tuple[str, ...]]]:
    """Struct types holding every candidate key path of ``fields``.

    Returns the presence type (every path as VARIANT, so a missing key is SQL
    NULL and a JSON null is a variant null), the typed type (every path as
    its column's type) and, per key path, the struct field names reaching
    it.  Nested keys sit in a struct under their parent.  A parent whose name
    is also a top-level candidate is read through the top-level field only.
    """
    top_level: dict[str, str] = {}
    nested: dict[str, dict[str, str]] = {}
    for name, data_type in fields:
        top, *splits = flattened_candidates(name)
        top_level.setdefault(top[0], data_type)
        for parent, child in splits:
            nested.setdefault(parent, {}).setdefault(child, data_type)
    accessors: dict[tuple[str, ...], tuple[str, ...]] = {(k,): (k,) for k in top_level}
    presence = [f"`{k}`: VARIANT" for k in top_level]
    typed = [f"`{k}`: {t.upper()}" for k, t in top_level.items()]
    for parent, children in nested.items():
        if parent in top_level:
            for child in children:
                accessors[(parent, child)] = (parent, "", child)  # read through the top-level VARIANT
            continue
        presence.append(f"`{parent}`: STRUCT<" + ", ".join(f"`{c}`: VARIANT" for c in children) + ">")
        typed.append(f"`{parent}`: STRUCT<" + ", ".join(f"`{c}`: {t.upper()}" for c, t in children.items()) + ">")
        for child in children:
            accessors[(parent, child)] = (parent, child)
    return "STRUCT<" + ", ".join(presence) + ">", "STRUCT<" + ", ".join(typed) + ">", accessors


def _field(struct: Column, names: tuple[str, ...], data_type: str | None = None) -> Column:
    """The value at ``names`` in a looked-up struct.

    ``(parent, "", child)`` marks a nested key whose parent is also a
    top-level column: it is read from the parent's VARIANT, as a VARIANT
    (``data_type`` None) or as ``data_type``.
    """
    if len(names) == 3:
        parent = struct.getField(names[0])
        return F.try_variant_get(parent, _key_path(names[2]), data_type or "variant")
    for n in names:
        struct = struct.getField(n)
    return struct


def _key_path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def flatten_events(records: DataFrame, fields: list[tuple[str, str]] | None = None,
                   payloads: list[str] | None = None) -> DataFrame:
    """Flatten payload columns of ``records`` into typed columns.

    Output: ``fields`` in order, then the payload columns (raw text only where
    the payload did not parse to an object), then every other outer column.

    The work runs as three projections so that each generated method stays
    small: parse each payload once, read every candidate key path once as a
    VARIANT, then assemble typed columns from those values.
    """
    accept_repeated_keys(records.sparkSession)
    fields = fields or EVENT_FIELDS
    payloads = payloads or PAYLOAD_COLUMNS
    outer = [c for c in records.columns if c not in payloads]
    # Parsing and key lookup each run inside a one-row generator: predicates
    # on flattened columns cannot be pushed below a generator, so the
    # optimizer never copies the parse or the casts into a pushed-down filter
    # (which would evaluate them twice per row).
    parsed = records.select(
        *[F.col(c) for c in records.columns],
        F.inline(F.array(F.struct(*[parse_object(F.col(p)).alias(_PARSED.format(p)) for p in payloads]))),
    )
    # Two casts per payload read every candidate key path at once: one into
    # VARIANTs (presence: missing key is SQL NULL, JSON null is not) and one
    # into the columns' types (values).
    presence_type, typed_type, accessors = _lookup_structs(fields)
    looked_up = parsed.select(
        *[F.col(c) for c in records.columns],
        *[F.col(_PARSED.format(p)) for p in payloads],
        F.inline(F.array(F.struct(
            *[F.try_variant_get(F.col(_PARSED.format(p)), "$", presence_type).alias(_PRESENT.format(p))
              for p in payloads],
            *[F.try_variant_get(F.col(_PARSED.format(p)), "$", typed_type).alias(_TYPED.format(p))
              for p in payloads],
        ))),
    )
    out: list[Column] = []
    for name, data_type in fields:
        if name in outer:
            value: Column = F.col(name).cast(data_type)
        else:
            value = F.lit(None).cast(data_type)
        for p in payloads:  # later payloads override earlier ones
            top, *nested = [path for path in flattened_candidates(name) if path in accessors]
            raw = _field(F.col(_PRESENT.format(p)), accessors[top])
            present = raw.isNotNull() & ~is_object_value(raw)
            # Only read where ``present`` holds, so the top-level value needs no second check.
            chosen = _checked(raw, _field(F.col(_TYPED.format(p)), accessors[top]), data_type)
            for path in nested:
                raw_nested = _field(F.col(_PRESENT.format(p)), accessors[path])
                typed_nested = (_field(F.col(_PRESENT.format(p)), accessors[path], data_type)
                                if len(accessors[path]) == 3 else _field(F.col(_TYPED.format(p)), accessors[path]))
                chosen = F.when(raw_nested.isNotNull(), _checked(raw_nested, typed_nested, data_type)).otherwise(chosen)
                present = present | raw_nested.isNotNull()
            value = F.when(present, chosen).otherwise(value)
        out.append(value.alias(name))
    field_names = {n for n, _ in fields}
    raw = [F.when(F.col(_PARSED.format(p)).isNull(), F.col(p)).alias(p) for p in payloads]
    rest = [F.col(c) for c in outer if c not in field_names]
    return looked_up.select(*out, *raw, *rest)


def malformed_payload_flags(records: DataFrame, payloads: list[str] | None = None) -> DataFrame:
    """Add ``bad_<payload>`` flags: text present but not a JSON object."""
    accept_repeated_keys(records.sparkSession)
    payloads = payloads or PAYLOAD_COLUMNS
    return records.select(
        "*",
        *[(F.col(p).isNotNull() & parse_object(F.col(p)).isNull()).alias(f"bad_{p.lower()}")
          for p in payloads],
    )


def explode_dump_files(dumps: DataFrame, body: str = "body", keep: list[str] | None = None,
                       record_keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split whole dump files into event records.

    A body that is exactly one JSON array yields one record per element, with
    ``record_keys`` (default ANONID, LOG, GEO) read as text; an absent key
    gives NULL.  Any other body rejects the whole file.

    Returns ``(records, rejected)``: records carry the ``keep`` columns of
    their file; ``rejected`` lists the ``keep`` columns of rejected files.
    Both read one stored copy of the split files, so that ``dumps`` is read and parsed once.
    Each file is parsed inside one task, one element at a time; :func:`read_array_files` spreads large files.
    """
    keep = keep if keep is not None else ["file_name"]
    record_keys = record_keys or ["ANONID", "LOG", "GEO"]
    accept_repeated_keys(dumps.sparkSession)
    parsed = dumps.select(*keep, F.transform(array_elements(F.col(body)), parse_value).alias("__records"))
    judged = parsed.withColumn("__whole", F.coalesce(F.forall("__records", lambda r: r.isNotNull()), F.lit(False)))
    # A rejected or empty file keeps one row, without a record.
    elements = judged.select(*keep, "__whole", F.explode_outer(F.when(F.col("__whole"), F.col("__records"))).alias("__rec"))
    split = elements.select(
        *keep, "__whole", F.col("__rec").isNotNull().alias("__found"),
        *[F.try_variant_get(F.col("__rec"), f'$["{k}"]', "string").alias(k) for k in record_keys],
    )
    folder = run_folder(dumps.sparkSession, "dump-records")
    split.write.parquet(folder)
    stored = dumps.sparkSession.read.schema(split.schema).parquet(folder)
    records, rejected = stored.where("__found").select(*keep, *record_keys), stored.where("not __whole").select(*keep)
    return records, rejected


__all__ = ["flatten_events", "malformed_payload_flags", "explode_dump_files", "get_raw"]
