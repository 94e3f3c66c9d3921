"""Character-level string rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyload.functions._util import as_column


def strip_chars(col: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``; case, other characters and NULL kept."""
    return F.translate(as_column(col), chars, "")


def lower_text(col: Column | str) -> Column:
    """Lower case by the Unicode full mapping, whatever the JVM's locale: 'İ' becomes 'i' and a combining dot."""
    return F.collate(F.lower(F.collate(as_column(col), "UNICODE")), "UTF8_BINARY")


def trimmed_lower(col: Column | str) -> Column:
    """Lower-case after trimming white space at both ends; empty results become NULL."""
    v = lower_text(F.regexp_replace(as_column(col), r"^\s+|\s+$", ""))
    return F.when(v != "", v)


def digits_only(col: Column | str) -> Column:
    """Keep ASCII digits only; empty results become NULL."""
    v = F.regexp_replace(as_column(col), r"[^0-9]", "")
    return F.when(v != "", v)
