"""Aggregate reports over the trip fact table.

Every report is a ``groupBy`` with partial (map-side) aggregation, so a hot
pickup zone only makes one partial row per task instead of a hot shuffle
partition. Dimension attributes come from broadcast lookups of bounded size
or, for code labels, from the same label expressions the dimensions use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import trips as tf
from tripmart.operators.joins import small_side


def trips_by_zone_day(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_location_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("total_amount").alias("amount_total"),
    )


def hourly_demand(fact: DataFrame, dates: DataFrame, times: DataFrame, date_rows: int | None = None) -> DataFrame:
    d = small_side(dates.select(F.col("date_id").alias("pickup_date_id"), "day_category"), date_rows)
    t = small_side(times.select(F.col("time_id").alias("pickup_time_id"), "hour", "time_of_day_category"), 24)
    joined = fact.join(d, "pickup_date_id", "left").join(t, "pickup_time_id", "left")
    return joined.groupBy("day_category", "time_of_day_category", "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def payment_mix_by_service(fact: DataFrame) -> DataFrame:
    """Trips and money per payment method within each service, with the trip share.

    The payment dimension holds the label of every code present in silver, so
    the label is computed from the code instead of joined.
    """
    per_code = fact.groupBy("taxi_type_id", "payment_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
    )
    # The window runs over the aggregated rows: one per service and code.
    service = Window.partitionBy("taxi_type_id")
    return per_code.select(
        "taxi_type_id",
        "payment_id",
        tf.payment_label(F.col("payment_id")).alias("payment_method"),
        "trips",
        (F.col("trips") / F.sum("trips").over(service)).alias("share"),
        "fare_total",
        "tip_total",
    )


def tip_bins_by_payment(fact: DataFrame) -> DataFrame:
    rows = fact.select(
        tf.payment_label(F.col("payment_id")).alias("payment_method"),
        tf.tip_bin(F.col("tip_amount")).alias("tip_amount_bin"),
        tf.tip_ratio(F.col("tip_amount"), F.col("fare_amount")).alias("tip_percentage"),
    )
    return rows.groupBy("payment_method", "tip_amount_bin").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
    )


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def zone_names(locations: DataFrame) -> DataFrame:
    """One zone name per location id: the smallest by code point when listed twice."""
    return locations.groupBy("location_id").agg(F.min("zone").alias("zone"))


def top_zone_pairs(flows: DataFrame, locations: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest pairs; ties go to the smaller pickup, then dropoff id."""
    order = [F.col("trips").desc(), F.col("pickup_location_id").asc(), F.col("dropoff_location_id").asc()]
    # A top-k: every task keeps its k best rows, so only k rows per task move.
    top = flows.orderBy(*order).limit(k)
    names = small_side(zone_names(locations))
    pu = names.select(F.col("location_id").alias("pickup_location_id"), F.col("zone").alias("pickup_zone"))
    do = names.select(F.col("location_id").alias("dropoff_location_id"), F.col("zone").alias("dropoff_zone"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(pu, "pickup_location_id", "left").join(do, "dropoff_location_id", "left").select(
        "rank", "pickup_location_id", "dropoff_location_id", "trips", "pickup_zone", "dropoff_zone"
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_date", "taxi_type_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("total_amount").alias("amount_total"),
    )


def borough_month_summary(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips per pickup borough and month; an id listed twice counts under each row."""
    boroughs = small_side(locations.select(F.col("location_id").alias("pickup_location_id"), "borough"))
    joined = fact.join(boroughs, "pickup_location_id", "left")
    return joined.groupBy(
        "borough",
        F.year("pickup_date").cast("long").alias("year"),
        F.month("pickup_date").cast("long").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
    )


def rate_type_summary(fact: DataFrame) -> DataFrame:
    per_code = fact.groupBy("rate_code_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("_fare"),
        F.sum("trip_distance").alias("_miles"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
    )
    return per_code.select(
        "rate_code_id",
        tf.rate_label(F.col("rate_code_id")).alias("rate_type"),
        "trips",
        (F.col("_fare") / F.col("_miles")).alias("fare_per_mile"),
        "avg_duration",
    )


def approx_distinct_trips_per_day(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Trips and a HyperLogLog++ estimate of distinct trip keys per pickup day."""
    return fact.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("trip_id", rsd).alias("distinct_trip_ids"),
    )


def approx_fare_quantiles_by_zone(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile fare per pickup zone from mergeable quantile sketches."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    agg = fact.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return agg.select(
        "pickup_location_id",
        "trips",
        F.col("_q")[0].alias("fare_p50"),
        F.col("_q")[1].alias("fare_p90"),
        F.col("_q")[2].alias("fare_p99"),
    )


def approx_duration_quantiles_by_hour(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.95], accuracy)
    hour = (F.col("pickup_time_id") - schemas.TIME_KEY_BASE).cast("long").alias("hour")
    agg = fact.groupBy("taxi_type_id", hour).agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return agg.select(
        "taxi_type_id", "hour", "trips", F.col("_q")[0].alias("duration_p50"), F.col("_q")[1].alias("duration_p95")
    )


def heavy_pickup_zones(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of all trips.

    One aggregation pass: partial counts per task, one row per zone after the
    shuffle; the total is summed over those per-zone rows. The counts are exact,
    which is within any error an estimate would be allowed.
    """
    per_zone = fact.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy(F.lit(0)))
    return per_zone.withColumn("_n", total).where(F.col("trips") >= F.col("_n") * share).select(
        "pickup_location_id", "trips"
    )


def star_trips(fact: DataFrame, dates: DataFrame, times: DataFrame, locations: DataFrame,
               date_rows: int | None = None) -> DataFrame:
    """The fact table with its date, time, location, payment and rate attributes.

    Left joins keep every fact row; a location id listed twice yields a row for
    each listing. Date, time and location dimensions are broadcast after a size
    check. The payment and rate dimensions hold one labelled row per code
    present in silver, so every fact code finds exactly its label there; the
    label is computed from the code instead, which spares two scans of silver.
    """
    d = small_side(dates.select(F.col("date_id").alias("pickup_date_id"), "day_of_week", "day_category"), date_rows)
    t = small_side(times.select(F.col("time_id").alias("pickup_time_id"), "hour", "time_of_day_category"), 24)
    loc = small_side(locations.select("location_id", "borough", "zone"))
    pu = loc.select(F.col("location_id").alias("pickup_location_id"),
                    F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"))
    do = loc.select(F.col("location_id").alias("dropoff_location_id"),
                    F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone"))
    joined = (fact.join(d, "pickup_date_id", "left").join(t, "pickup_time_id", "left")
              .join(pu, "pickup_location_id", "left").join(do, "dropoff_location_id", "left"))
    return joined.select(
        "trip_id", "taxi_type_id", "pickup_date", "day_of_week", "day_category", "hour", "time_of_day_category",
        "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
        tf.payment_label(F.col("payment_id")).alias("payment_method"),
        tf.rate_label(F.col("rate_code_id")).alias("rate_type"),
        "trip_distance", "trip_duration_minutes", "fare_amount", "tip_amount", "total_amount",
    )


def monthly_zone_service_mix(labelled_silver: DataFrame) -> DataFrame:
    """Trips, revenue and share of trips per pickup zone, service and source month.

    ``labelled_silver`` is silver with the ``year`` and ``month`` of each row's file.
    """
    per_service = labelled_silver.groupBy("pickup_location_id", "taxi_type", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount_total"))
    # The window runs over the aggregated rows: one per service.
    zone_month = Window.partitionBy("pickup_location_id", "year", "month")
    return per_service.withColumn("trip_share", F.col("trips") / F.sum("trips").over(zone_month))


def peak_trips_in_progress(silver: DataFrame) -> DataFrame:
    """The most trips of a service in progress at one moment of each day, and the first such moment.

    Pickups and dropoffs become changes of the count, summed per moment before the
    shuffle. Each day is counted on its own, from the number of trips that were under way
    when it began, so no task sees a service's whole history and long trips cost no more
    than short ones. Days that trips only pass through have their peak at midnight.
    """
    change = F.explode(F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))))
    moments = (silver.select("taxi_type", change.alias("c")).groupBy("taxi_type", F.col("c.at").alias("at"))
               .agg(F.sum("c.change").alias("change")).withColumn("day", F.to_date("at")))
    history = Window.partitionBy("taxi_type").orderBy("day")
    days = (moments.groupBy("taxi_type", "day").agg(F.sum("change").alias("net"))
            .select("taxi_type", "day", F.lead("day").over(history).alias("next_day"), F.sum("net").over(history).alias("left_over"),
                    (F.sum("net").over(history) - F.col("net")).alias("taken_over")))

    # Midnight is a moment of every day, where what was taken over comes in.
    midnights = days.select("taxi_type", F.col("day").cast("timestamp_ntz").alias("at"), F.col("taken_over").alias("change"), "day")
    counted = moments.unionByName(midnights).groupBy("taxi_type", "day", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("taxi_type", "day").orderBy("at"))
    peaks = (counted.select("taxi_type", "day", F.struct((-running).alias("below"), "at").alias("moment"))
             .groupBy("taxi_type", "day").agg(F.min("moment").alias("peak"))
             .select("taxi_type", "day", (-F.col("peak.below")).alias("peak_trips"), F.col("peak.at").alias("peak_at")))
    between = (days.where((F.col("left_over") > 0) & (F.date_add("day", 1) < F.col("next_day")))
               .select("taxi_type", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"),
                       F.col("left_over").alias("peak_trips"))
               .withColumn("peak_at", F.col("day").cast("timestamp_ntz")))
    return peaks.where("peak_trips > 0").unionByName(between)
