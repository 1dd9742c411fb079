"""Data-quality reports: invalid, repeated, late, unmapped and conflicting rows.

All of them aggregate first and join afterwards, so a hot key only costs one
partial row per task, and joins only ever see already-reduced inputs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import trips as tf

def rule_failures() -> dict[str, Column]:
    """Each silver rule as a 'fails' flag; a null or NaN in a tested column fails."""
    p = F.col("passenger_count")
    fare = F.col("fare_amount")
    dist = F.col("trip_distance")
    pick = F.col("pickup_datetime")
    drop = F.col("dropoff_datetime")
    return {
        "passengers": p.isNull() | ~(p > 0),
        "fare": fare.isNull() | F.isnan(fare) | ~(fare > 0),
        "distance": dist.isNull() | F.isnan(dist) | ~(dist > 0),
        "time_order": pick.isNull() | drop.isNull() | ~(drop > pick),
    }


def invalid_trip_reasons(standardized: DataFrame) -> DataFrame:
    """Rows failing each rule per service, and rows failing that rule alone.

    One aggregation per service with eight conditional counts, then an unpivot,
    so every rule gets a row even when nothing fails it.
    """
    fails = rule_failures()
    flags = standardized.select("taxi_type", *[c.cast("int").alias(n) for n, c in fails.items()])
    total = sum(F.col(n) for n in fails)
    sums = []
    for name in fails:
        sums.append(F.sum(name).alias(f"{name}__failing"))
        sums.append(F.sum(F.when((F.col(name) == 1) & (total == 1), 1).otherwise(0)).alias(f"{name}__only"))
    per_service = flags.groupBy("taxi_type").agg(*sums)
    stack = ", ".join(f"'{n}', `{n}__failing`, `{n}__only`" for n in fails)
    return per_service.selectExpr(
        "taxi_type", f"stack({len(fails)}, {stack}) as (rule, failing, only_rule)"
    ).select("taxi_type", "rule", F.col("failing").cast("long"), F.col("only_rule").cast("long"))


# The standardized columns that identify a repeated trip: all but the path month.
TRIP_IDENTITY = tuple(f.name for f in schemas.STANDARDIZED.fields if f.name not in ("year", "month"))


def repeated_raw_rows(standardized_with_source: DataFrame) -> DataFrame:
    """Trips occurring more than once, within a file or across files.

    Grouping treats nulls as equal and NaN as equal to NaN. The trip key is
    computed once per group, not per row.
    """
    label = F.col("year") * 100 + F.col("month")
    groups = standardized_with_source.groupBy(*TRIP_IDENTITY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        (F.min(label) != F.max(label)).alias("cross_month"),
    )
    return groups.where(F.col("copies") >= 2).select(
        tf.trip_id().alias("trip_id"), "copies", "files", F.coalesce("cross_month", F.lit(False)).alias("cross_month")
    )


def shared_trip_ids(silver: DataFrame) -> DataFrame:
    """Trip keys held by several silver rows, and whether different trips collide."""
    distinct_rows = silver.groupBy(*silver.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy("trip_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("rows") >= 2).select(
        "trip_id", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("collision")
    )


def late_arriving_trips(standardized: DataFrame) -> DataFrame:
    """Per source month, rows whose pickup falls before or after the month of their file."""
    pick = F.col("pickup_datetime")
    picked = F.year(pick) * 100 + F.month(pick)
    label = F.col("year") * 100 + F.col("month")
    return standardized.groupBy("taxi_type", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(picked < label, 1)).alias("earlier"),
        F.count(F.when(picked > label, 1)).alias("later"),
        F.count(F.when(pick.isNull(), 1)).alias("no_pickup"),
    )


def outside_calendar_trips(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("taxi_type_id", F.year("pickup_date").cast("long").alias("pickup_year")).agg(
        F.count(F.when(F.col("pickup_date_id").isNull(), 1)).alias("null_pickup_key"),
        F.count(F.when(F.col("dropoff_date_id").isNull(), 1)).alias("null_dropoff_key"),
    )
    return agg.where((F.col("null_pickup_key") > 0) | (F.col("null_dropoff_key") > 0))


def unmapped_location_trips(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips per role and location id that the location dimension does not list.

    Trips are first reduced to one row per (role, id); only those few rows meet
    the dimension in an anti-join.
    """
    per_id = fact.select(
        F.explode(F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
            F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
        )).alias("r")
    ).select("r.role", "r.location_id").groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    known = locations.select("location_id").where(F.col("location_id").isNotNull()).distinct()
    unmatched = per_id.join(known, "location_id", "left_anti")
    return unmatched.select("role", "location_id", "trips")


def zone_lookup_conflicts(zone_lookup: DataFrame) -> DataFrame:
    """Location ids defined more than once, with their distinct zone texts in code-point order."""
    agg = zone_lookup.groupBy(F.col("LocationID").cast("long").alias("location_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("Zone")).alias("zones"),
    )
    return agg.where(F.col("rows") >= 2)


# Limits beyond which a trip is implausible for a city taxi.
MAX_MPH = 100.0
MAX_MINUTES = 24 * 60
MAX_MILES = 500.0
MAX_TOTAL = 1000.0


def implausible_trips(fact: DataFrame) -> DataFrame:
    """Valid trips that still look wrong, per service and pickup month.

    too_fast: above 100 mph, taking a trip under a minute as one minute;
    too_long: over a day; too_far: over 500 miles; huge_total: a total above
    1,000 (or infinite). A trip may count in several columns.
    """
    mph = F.col("trip_distance") * 60 / F.greatest(F.col("trip_duration_minutes"), F.lit(1.0))
    return fact.groupBy(
        "taxi_type_id",
        F.year("pickup_date").cast("long").alias("year"),
        F.month("pickup_date").cast("long").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(mph > MAX_MPH, 1)).alias("too_fast"),
        F.count(F.when(F.col("trip_duration_minutes") > MAX_MINUTES, 1)).alias("too_long"),
        F.count(F.when(F.col("trip_distance") > MAX_MILES, 1)).alias("too_far"),
        F.count(F.when((F.col("total_amount") > MAX_TOTAL) & ~F.isnan("total_amount"), 1)).alias("huge_total"),
    )


def latest_trips(labelled_silver: DataFrame) -> DataFrame:
    """One row per trip key: a row from the latest source month that holds it.

    Repairs a table that repeated loads have filled with copies. ``labelled_silver`` is silver
    with the ``year`` and ``month`` of each row's file. Copies collapse before the shuffle.
    """
    others = [c for c in labelled_silver.columns if c != "trip_id"]
    latest = F.max_by(F.struct(*others), F.struct("year", "month")).alias("row")
    return labelled_silver.groupBy("trip_id").agg(latest).select("trip_id", "row.*")


#: Columns that should be unique and never null, by table.
UNIQUE_KEYS = (
    ("silver_trips", "trip_id"), ("fact_trips", "trip_id"), ("trip_metrics", "trip_id"), ("dim_date", "date_id"),
    ("dim_time", "time_id"), ("dim_locations", "location_id"), ("dim_payments", "payment_id"),
)
#: Columns of the fact table, with the dimension column that should hold their values.
FACT_REFERENCES = (
    ("pickup_date_id", "dim_date", "date_id"), ("dropoff_date_id", "dim_date", "date_id"),
    ("pickup_time_id", "dim_time", "time_id"), ("dropoff_time_id", "dim_time", "time_id"),
    ("pickup_location_id", "dim_locations", "location_id"), ("dropoff_location_id", "dim_locations", "location_id"),
    ("payment_id", "dim_payments", "payment_id"), ("rate_code_id", "dim_rate_types", "rate_id"),
    ("taxi_type_id", "dim_taxi_types", "taxi_type_id"),
)


def warehouse_checks(read: Callable[[str], DataFrame]) -> DataFrame:
    """Failures of the warehouse's declared keys and references, one row per check, also where nothing fails.

    ``read`` gives a table by its name. ``unique`` counts the values that several rows hold,
    ``not_null`` the rows without a value, ``relationship`` the fact rows whose value no
    dimension row has. Rows are counted per value first, so a frequent value costs one row per task.
    """
    def counted(table: str, column: str) -> DataFrame:
        return read(table).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))

    def checks(values: DataFrame, table: str, column: str, second: str, failing: Column) -> DataFrame:
        sums = values.agg(F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("not_null"), F.sum(failing).alias(second))
        kinds = F.array(*(F.struct(F.lit(k).alias("check_type"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                   F.coalesce(k, F.lit(0)).cast("long").alias("failing")) for k in ("not_null", second)))
        return sums.select(F.inline(kinds))

    parts = [checks(counted(t, c), t, c, "unique", F.when(F.col("value").isNotNull() & (F.col("rows") > 1), 1)) for t, c in UNIQUE_KEYS]
    for column, dimension, key in FACT_REFERENCES:
        known = read(dimension).select(F.col(key).cast("string").alias("known")).distinct()
        values = counted("fact_trips", column).join(known, F.col("value").cast("string") == F.col("known"), "left")
        parts.append(checks(values, "fact_trips", column, "relationship",
                            F.when(F.col("value").isNotNull() & F.col("known").isNull(), F.col("rows"))))
    return reduce(DataFrame.unionByName, parts)
