"""Tolerant conversions of raw trip values into the standardized types.

Raw files disagree on types: a code may be stored as int, double or text, a
timestamp as a real timestamp, a date or free text. These functions turn a
column of any such type into the target type with built-in expressions only,
so they stay inside whole-stage code generation and never depend on the
session time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal or exponent notation, single underscores allowed between digits,
# white space allowed around the number.
_NUMBER_TEXT = r"^\s*[+-]?(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?\s*$"
# Infinity and not-a-number spellings, letter case ignored.
_INF_TEXT = r"(?i)^\s*\+?(inf|infinity)\s*$"
_NEG_INF_TEXT = r"(?i)^\s*-(inf|infinity)\s*$"
_NAN_TEXT = r"(?i)^\s*[+-]?nan\s*$"

# A date, optionally with a time and an offset.
_TIMESTAMP_TEXT = (
    r"^\s*\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)?\s*$"
)
# An offset follows a time of day; the day of a bare date is none.
_OFFSET_SUFFIX = r":\d{2}(\.\d{1,9})?\s*(Z|z|[+-]\d{2}(:?\d{2})?)\s*$"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def number_from_text(text: Column) -> Column:
    """Parse numeric text to double; junk gives null, NaN and infinity stay."""
    digits = F.regexp_replace(F.regexp_replace(text, r"\s", ""), "_", "")
    return (
        F.when(text.rlike(_NUMBER_TEXT), digits.try_cast("double"))
        .when(text.rlike(_INF_TEXT), F.lit(float("inf")))
        .when(text.rlike(_NEG_INF_TEXT), F.lit(float("-inf")))
        .when(text.rlike(_NAN_TEXT), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def as_double(col: Column, source: T.DataType) -> Column:
    """Any raw numeric or text column as double; NaN and infinity kept."""
    if isinstance(source, T.StringType):
        return number_from_text(col)
    if isinstance(source, T.BooleanType):
        return col.cast("int").cast("double")
    if isinstance(source, _NUMERIC):
        return col.cast("double")
    return F.lit(None).cast("double")


def is_infinite(value: Column) -> Column:
    return value.isin(float("inf"), float("-inf"))


def integer_parts(col: Column, source: T.DataType) -> tuple[Column, Column]:
    """Return (value, infinite) for a raw column converted to a 64-bit integer.

    The value truncates toward zero; null, junk, NaN and finite values out of
    the 64-bit range give null. ``infinite`` is true when the raw value was an
    infinity, which makes the whole row a reject.
    """
    if isinstance(source, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("long"), F.lit(False)
    if isinstance(source, T.BooleanType):
        return col.cast("long"), F.lit(False)
    dbl = as_double(col, source)
    # try_cast gives null for NaN, infinities and values beyond the 64-bit range.
    return dbl.try_cast("long"), F.coalesce(is_infinite(dbl), F.lit(False))


def ntz_from_epoch_micros(micros: Column) -> Column:
    """Wall-clock UTC timestamp_ntz from microseconds since the epoch."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def timestamp_from_text(text: Column) -> Column:
    """Parse timestamp text to timestamp_ntz.

    Text with an offset (``Z``, ``+02:00``, ``-0500``) is converted to UTC; text
    without one is taken as wall-clock time; a bare date is midnight; anything
    else, including impossible dates, is null.
    """
    valid = text.rlike(_TIMESTAMP_TEXT)
    with_offset = text.rlike(_OFFSET_SUFFIX)
    trimmed = F.trim(text)
    utc = ntz_from_epoch_micros(F.unix_micros(trimmed.try_cast("timestamp")))
    local = trimmed.try_cast("timestamp_ntz")
    return F.when(valid & with_offset, utc).when(valid, local).otherwise(F.lit(None).cast("timestamp_ntz"))


def as_timestamp(col: Column, source: T.DataType) -> Column:
    """Any raw timestamp-like column as timestamp_ntz holding UTC wall-clock time."""
    if isinstance(source, T.TimestampNTZType):
        return col
    if isinstance(source, T.TimestampType):
        # An instant: keep its UTC wall-clock reading, whatever the session zone.
        return ntz_from_epoch_micros(F.unix_micros(col))
    if isinstance(source, T.DateType):
        return col.cast("timestamp_ntz")
    if isinstance(source, T.StringType):
        return timestamp_from_text(col)
    if isinstance(source, T.LongType):
        # Nanosecond timestamps read as raw integers; exact decimal division keeps every microsecond.
        return ntz_from_epoch_micros(F.floor(col.cast("decimal(20,0)") / 1000).cast("long"))
    return F.lit(None).cast("timestamp_ntz")


def as_string(col: Column, source: T.DataType) -> Column:
    if isinstance(source, T.StringType):
        return col
    return col.cast("string")
