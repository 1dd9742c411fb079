"""The star schema: silver trips, six dimensions, the trip fact and metrics.

All builders are ``DataFrame -> DataFrame`` functions without I/O. The trip
path is projections, filters and broadcast lookups only, so silver, fact and
metrics run without a shuffle before their writers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import trips as tf
from tripmart.operators.joins import small_side


def valid_trip() -> Column:
    """The silver validity rule; a null or NaN in a tested column fails it.

    A plain conjunction, so the optimizer can push each test on a raw column
    (fare and distance where files store them as doubles) into the scan.
    """
    fare = F.col("fare_amount")
    dist = F.col("trip_distance")
    return (
        (F.col("passenger_count") > 0)
        & (fare > 0) & ~F.isnan(fare)
        & (dist > 0) & ~F.isnan(dist)
        & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
    )


def silver_trips(standardized: DataFrame,
                 default_rate: int = schemas.DEFAULT_RATE_CODE,
                 default_payment: int = schemas.DEFAULT_PAYMENT_TYPE,
                 carried: Sequence[str] = ()) -> DataFrame:
    """Valid trips with default codes, whole-minute duration and a surrogate key, then the ``carried`` columns.

    Repeated trips stay repeated; the key is not unique.
    """
    kept = tf.with_trip_id(standardized.where(valid_trip()))
    return kept.select(
        "trip_id",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "taxi_type",
        "trip_type",
        F.coalesce("rate_code_id", F.lit(default_rate).cast("long")).alias("rate_code_id"),
        F.coalesce("payment_type", F.lit(default_payment).cast("long")).alias("payment_type"),
        tf.trip_duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("trip_duration_minutes"),
        *carried,
    )


def calendar_days(start: dt.date, end: dt.date) -> int:
    return (end - start).days + 1


def date_key(d: Column, start: dt.date = schemas.CALENDAR_START, end: dt.date = schemas.CALENDAR_END,
             key_base: int = schemas.DATE_KEY_BASE) -> Column:
    """The date dimension's key of a date: days since ``start`` plus ``key_base``; null outside the calendar."""
    return F.when(d.between(F.lit(start), F.lit(end)), (F.datediff(d, F.lit(start)) + key_base).cast("long"))


def time_key(hour: Column, key_base: int = schemas.TIME_KEY_BASE) -> Column:
    """The time dimension's key of a whole hour."""
    return (hour + key_base).cast("long")


def dim_date(spark: SparkSession, start: dt.date = schemas.CALENDAR_START, end: dt.date = schemas.CALENDAR_END,
             key_base: int = schemas.DATE_KEY_BASE) -> DataFrame:
    """One row per calendar day; keys count up from ``key_base`` in date order."""
    days = spark.range(0, calendar_days(start, end), 1, 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d, start, end, key_base).alias("date_id"),
        d.alias("full_date"),
        F.year(d).cast("long").alias("year"),
        tf.quarter_label(d).alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        tf.weekday_name(d).alias("day_of_week"),
        tf.day_category(d).alias("day_category"),
    )


def dim_time(spark: SparkSession, key_base: int = schemas.TIME_KEY_BASE) -> DataFrame:
    """The 24 whole hours of a day; keys count up from ``key_base``."""
    h = F.col("id")
    return spark.range(0, 24, 1, 1).select(
        time_key(h, key_base).alias("time_id"),
        tf.hour_text(h).alias("time_value"),
        h.cast("long").alias("hour"),
        tf.day_part(h).alias("time_of_day_category"),
    )


def dim_locations(zone_lookup: DataFrame) -> DataFrame:
    """The zone lookup renamed; nothing filtered or merged."""
    return zone_lookup.select(
        F.col("LocationID").cast("long").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def dim_payments(silver: DataFrame) -> DataFrame:
    codes = silver.select(F.coalesce("payment_type", F.lit(0)).cast("long").alias("payment_id")).distinct()
    return codes.select("payment_id", tf.payment_label(F.col("payment_id")).alias("payment_method"))


def dim_rate_types(silver: DataFrame) -> DataFrame:
    codes = silver.select(F.coalesce("rate_code_id", F.lit(0)).cast("long").alias("rate_id")).distinct()
    return codes.select("rate_id", tf.rate_label(F.col("rate_id")).alias("rate_type"))


def dim_taxi_types(spark: SparkSession, rows: tuple = schemas.TAXI_TYPES) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.DIM_TAXI_TYPES)


def fact_trips(silver: DataFrame, dates: DataFrame, times: DataFrame,
               date_rows: int | None = None) -> DataFrame:
    """One row per silver row with date and hour keys for pickup and dropoff.

    The dimensions are looked up with broadcast left joins: the date dimension
    is bounded by its calendar and the time dimension has 24 rows, so the fact
    side is never shuffled. Dates outside the calendar keep a null key.
    """
    date_keys = small_side(dates.select("full_date", "date_id"), date_rows)
    hour_keys = small_side(times.select("hour", "time_id"), 24)
    pd_ = date_keys.select(F.col("full_date").alias("_pd"), F.col("date_id").alias("pickup_date_id"))
    dd_ = date_keys.select(F.col("full_date").alias("_dd"), F.col("date_id").alias("dropoff_date_id"))
    ph_ = hour_keys.select(F.col("hour").alias("_ph"), F.col("time_id").alias("pickup_time_id"))
    dh_ = hour_keys.select(F.col("hour").alias("_dh"), F.col("time_id").alias("dropoff_time_id"))
    base = silver.select(
        "*",
        F.to_date("pickup_datetime").alias("_pd"),
        F.to_date("dropoff_datetime").alias("_dd"),
        tf.hour_of(F.col("pickup_datetime")).alias("_ph"),
        tf.hour_of(F.col("dropoff_datetime")).alias("_dh"),
    )
    joined = (base.join(pd_, "_pd", "left").join(ph_, "_ph", "left")
              .join(dd_, "_dd", "left").join(dh_, "_dh", "left"))
    return joined.select(
        "trip_id",
        "vendor_id",
        F.col("taxi_type").alias("taxi_type_id"),
        "passenger_count",
        "trip_distance",
        "trip_duration_minutes",
        "tip_amount",
        "fare_amount",
        "total_amount",
        F.col("payment_type").alias("payment_id"),
        "rate_code_id",
        "pickup_date_id",
        "pickup_time_id",
        "dropoff_date_id",
        "dropoff_time_id",
        "pickup_location_id",
        "dropoff_location_id",
        F.col("_pd").alias("pickup_date"),
    )


def fact_trips_keyed(silver: DataFrame, start: dt.date = schemas.CALENDAR_START,
                     end: dt.date = schemas.CALENDAR_END) -> DataFrame:
    """The fact table with date and hour keys computed by the dimensions' own key rules.

    Equal to :func:`fact_trips` joined to :func:`dim_date` and :func:`dim_time`,
    whose keys are functions of the date and the hour, but with no join and no
    broadcast at all: one projection per silver row.
    """
    pickup_date = F.to_date("pickup_datetime")
    dropoff_date = F.to_date("dropoff_datetime")
    return silver.select(
        "trip_id",
        "vendor_id",
        F.col("taxi_type").alias("taxi_type_id"),
        "passenger_count",
        "trip_distance",
        "trip_duration_minutes",
        "tip_amount",
        "fare_amount",
        "total_amount",
        F.col("payment_type").alias("payment_id"),
        "rate_code_id",
        date_key(pickup_date, start, end).alias("pickup_date_id"),
        time_key(tf.hour_of(F.col("pickup_datetime"))).alias("pickup_time_id"),
        date_key(dropoff_date, start, end).alias("dropoff_date_id"),
        time_key(tf.hour_of(F.col("dropoff_datetime"))).alias("dropoff_time_id"),
        "pickup_location_id",
        "dropoff_location_id",
        pickup_date.alias("pickup_date"),
    )


def trip_metric_columns() -> list[Column]:
    return [
        tf.duration_bin(F.col("trip_duration_minutes")).alias("trip_duration_bin"),
        tf.distance_bin(F.col("trip_distance")).alias("distance_bin"),
        tf.fare_bin(F.col("fare_amount")).alias("fare_amount_bin"),
        tf.tip_bin(F.col("tip_amount")).alias("tip_amount_bin"),
        tf.tip_ratio(F.col("tip_amount"), F.col("fare_amount")).alias("tip_percentage"),
    ]


def trip_metrics(fact: DataFrame) -> DataFrame:
    """Duration, distance, fare and tip bins and the tip ratio of every fact row."""
    return fact.select("trip_id", *trip_metric_columns())
