"""Column expressions over answer-key lists and respondent IDs.

All of them are native Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of the header line's first field; a record whose ID equals it is a header row.
HEADER_ID = "ID"

# Leading or trailing Unicode white space (tabs and no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A comma with any Unicode white space around it.
_SEPARATOR = r"(?U)\s*,\s*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keys(attributes: str | Column = "ATTRIBUTES") -> Column:
    """Split a comma-separated key list into an ``array<string>``.

    Every comma separates two keys; each key loses surrounding Unicode white
    space; empty keys stay as ``''``; order and repeats are kept; null text
    gives an empty list. ``'21,21 ,22,'`` becomes ``['21', '21', '22', '']``.
    """
    stripped = F.regexp_replace(_col(attributes), _EDGE_SPACE, "")
    return F.coalesce(F.split(stripped, _SEPARATOR), F.array().cast("array<string>"))


def non_empty_keys(keys: str | Column) -> Column:
    """The keys of a split list that are not the empty key."""
    return F.filter(_col(keys), lambda k: k != F.lit(""))


def is_header_row(id_col: str | Column = "ID") -> Column:
    """True for a header line loaded as data; null IDs are never header rows."""
    return _col(id_col).eqNullSafe(F.lit(HEADER_ID))


def attribute_column_name(attribute: str | Column = "AttributeKey", key: str | Column = "survey_value_key") -> Column:
    """``<AttributeKey>_<survey_value_key>``; null when the attribute is null."""
    return F.concat(_col(attribute), F.lit("_"), _col(key))


def normal_id(id_col: str | Column = "ID") -> Column:
    """Lower-cased ID without leading zeros; an all-zero ID becomes ``'0'``.

    Each character is lower-cased for itself. ``lower`` alone would turn a final capital
    sigma into another letter than elsewhere, and a dotted capital I into two characters.
    """
    lowered = F.lower(F.translate(_col(id_col), "\u03a3\u0130", "\u03c3i"))
    stripped = F.regexp_replace(lowered, r"^0+", "")
    return F.when((stripped == F.lit("")) & (F.length(_col(id_col)) > 0), F.lit("0")).otherwise(stripped)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The first day of the timestamp's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")
