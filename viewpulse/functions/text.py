"""Text formatting used in dashboard labels and insight messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_label(text: Column, length: int) -> Column:
    """The first ``length`` characters (code points) followed by ``...``, always."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))


def thousands(value: Column) -> Column:
    """A whole number with comma thousands separators, e.g. ``12,345``."""
    return F.format_number(value, 0)


def fixed_decimals(value: Column, decimals: int) -> Column:
    """A number with exactly ``decimals`` decimals and no separators.

    Rounds half to even on the double's exact binary value.
    """
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", value, F.lit(pattern))
