"""Strict parsing of event timestamp text.

Accepted form: ``YYYY-MM-DD``, then ``T`` or one space, then ``HH:MM:SS``,
an optional fraction and an optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset,
naming a real date and time.  Text without an offset is read as UTC.  Epoch
numbers, empty text and anything else give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"


def parse_event_time(text: Column) -> Column:
    """The instant the text names, or NULL when it does not parse."""
    normalised = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2})T", "$1 ")
    with_offset = F.when(normalised.rlike(_OFFSET), normalised).otherwise(F.concat(normalised, F.lit("Z")))
    parsed = F.try_to_timestamp(with_offset, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.when(text.rlike(TIMESTAMP_TEXT), parsed)


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(micros_per_day)).cast("int"))
