"""Column expressions of the trip warehouse: keys, durations, labels and bins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import schemas


def trip_duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Whole minutes elapsed from pickup to dropoff, fractions dropped, as double."""
    return F.timestamp_diff("MINUTE", pickup, dropoff).cast("double")


def shortest_exponent(x: Column, printed: Column) -> Column:
    """``printed``, with no more digits than needed if it has an exponent.

    Java may print some more, so 15 to 17 are taken where they read back as the same number. From 1e17 up, two equally
    short texts may do that; then the other one than the nearest may be taken.
    """
    cut = lambda digits: F.concat(F.regexp_extract(printed, rf"^-?\d\.\d{{1,{digits - 1}}}", 0), F.lit("E"), F.substring_index(printed, "E", -1))
    fewer = F.array(*(f for digits in (15, 16, 17) for f in (F.format_string(f"%.{digits - 1}E", x), cut(digits))))
    same = F.filter(fewer, lambda f: f.try_cast("double") == x)
    return F.when(printed.contains("E"), F.coalesce(F.get(same, F.lit(0)), printed)).otherwise(printed)


def _plain_from_exponent(printed: Column) -> Column:
    """The digits of a number such as ``-1.25E-7`` in plain form, with its decimal point moved by the exponent."""
    power = F.substring_index(printed, "E", -1).cast("int")
    digits = F.rtrim(F.regexp_replace(F.substring_index(printed, "E", 1), "[-.]", ""), F.lit("0"))
    whole = F.rpad(digits, F.greatest(F.length(digits), power + 1), F.lit("0"))
    large = F.concat(F.substring(whole, F.lit(1), power + 1),
                     F.when(F.length(digits) > power + 1, F.concat(F.lit("."), F.substring(digits, power + 2, F.length(digits)))).otherwise(""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.concat(F.when(printed.startswith("-"), "-").otherwise(""), F.when(power < 0, small).otherwise(large))


def double_text(x: Column, printed: Column | None = None) -> Column:
    """Shortest decimal text of a double, never in exponent form: 12, 12.5, 0.00001.

    Infinities and NaN read ``inf``, ``-inf`` and ``nan``. ``printed`` may pass
    ``x`` cast to string, by :func:`shortest_exponent`, so that is done once. Values printed in
    plain form only lose a trailing ``.0``; the rare exponent form is expanded.
    """
    s = shortest_exponent(x, x.cast("string")) if printed is None else printed
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(s.contains("E"), _plain_from_exponent(s))
        .when(s.endswith(".0"), F.substring(s, F.lit(1), F.length(s) - 2))
        .otherwise(s)
    )


def timestamp_text(ts: Column, printed: Column | None = None) -> Column:
    """``YYYY-MM-DD HH:MM:SS+00`` with a 3-digit fraction for whole milliseconds, else 6 digits.

    Built from the timestamp's own text, so no time zone is involved.
    ``printed`` may pass the timestamp already cast to string.
    """
    s = ts.cast("string") if printed is None else printed
    six = F.rpad(F.substring(s, 21, 6), 6, "0")
    frac = (
        F.when(F.length(s) <= 19, F.lit(""))
        .when(F.substring(six, 4, 3) == "000", F.concat(F.lit("."), F.substring(six, 1, 3)))
        .otherwise(F.concat(F.lit("."), six))
    )
    return F.concat(F.substring(s, 1, 19), frac, F.lit("+00"))


def key_text(col: Column, kind: str, printed: Column | None = None) -> Column:
    if kind == "timestamp":
        return timestamp_text(col, printed)
    if kind == "double":
        return double_text(col, printed)
    return col.cast("string")


def surrogate_key(columns: Sequence[tuple[str, str]], null_text: str = schemas.KEY_NULL_TEXT,
                  printed: dict[str, str] | None = None) -> Column:
    """Lower-case hex MD5 of the fields' text joined by '-', nulls written as ``null_text``.

    ``printed`` maps a field to a column already holding its string cast.
    """
    printed = printed or {}
    parts = [
        F.coalesce(key_text(F.col(name), kind, F.col(printed[name]) if name in printed else None), F.lit(null_text))
        for name, kind in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


TRIP_KEY_FIELDS = (
    ("vendor_id", "long"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("pickup_location_id", "long"),
    ("dropoff_location_id", "long"),
    ("total_amount", "double"),
)
PRINTED_KEY_FIELDS = ("pickup_datetime", "dropoff_datetime", "total_amount")


def with_trip_id(df: DataFrame, name: str = "trip_id") -> DataFrame:
    """Add the surrogate trip key, printing each timestamp and amount once per row."""
    printed = {f: f"__{f}_text" for f in PRINTED_KEY_FIELDS}
    staged = df.select("*", *[F.col(f).cast("string").alias(alias) for f, alias in printed.items()])
    # A step of its own, as the text is used many times: the generated code stays small.
    amount = printed["total_amount"]
    staged = staged.withColumn(amount, shortest_exponent(F.col("total_amount"), F.col(amount)))
    return staged.withColumn(name, surrogate_key(TRIP_KEY_FIELDS, printed=printed)).drop(*printed.values())


def trip_id() -> Column:
    return surrogate_key(TRIP_KEY_FIELDS)


def code_label(code: Column, labels: Mapping[int, str], other: str = schemas.OTHER_LABEL) -> Column:
    """Label a code by a lookup; a code not listed gets ``other``."""
    expr = None
    for value, label in labels.items():
        expr = F.when(code == value, F.lit(label)) if expr is None else expr.when(code == value, F.lit(label))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def payment_label(code: Column, labels: Mapping[int, str] = schemas.PAYMENT_LABELS) -> Column:
    return code_label(F.coalesce(code, F.lit(0)), labels)


def rate_label(code: Column, labels: Mapping[int, str] = schemas.RATE_LABELS) -> Column:
    return code_label(F.coalesce(code, F.lit(0)), labels)


def bin_label(value: Column, bins: Iterable[tuple], other: str) -> Column:
    """First matching range wins; ranges include both ends; no match gives ``other``."""
    expr = None
    for low, high, label, how in bins:
        if how == "lt":
            cond = value < high
        elif how == "eq":
            cond = value == low
        else:
            cond = value.between(low, high)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def duration_bin(minutes: Column) -> Column:
    return bin_label(minutes, schemas.DURATION_BINS, schemas.DURATION_OTHER)


def distance_bin(miles: Column) -> Column:
    return bin_label(miles, schemas.DISTANCE_BINS, schemas.DISTANCE_OTHER)


def fare_bin(fare: Column) -> Column:
    return bin_label(fare, schemas.FARE_BINS, schemas.FARE_OTHER)


def tip_bin(tip: Column) -> Column:
    return bin_label(tip, schemas.TIP_BINS, schemas.TIP_OTHER)


def tip_ratio(tip: Column, fare: Column) -> Column:
    """Tip over fare as a fraction rounded half away from zero to 2 places; null unless fare > 0."""
    usable = (fare > 0) & ~F.isnan(fare) & tip.isNotNull()
    return F.when(usable, F.round(tip / fare, 2) + F.lit(0.0))


def day_part(hour: Column, parts: Iterable[tuple[int, int, str]] = schemas.DAY_PARTS,
             other: str = schemas.DAY_PART_OTHER) -> Column:
    expr = None
    for low, high, label in parts:
        cond = hour.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def hour_text(hour: Column) -> Column:
    return F.format_string("%02d:00:00", hour)


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("long")


def weekday_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def day_category(d: Column) -> Column:
    return F.when(F.dayofweek(d).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def quarter_label(d: Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))
