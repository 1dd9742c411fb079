"""Demand forecast: learn how many trips start in each zone on each day of the coming month.

The forecast is made before the month begins, so a day is described by what the zone did up to then: its mean
daily trips over several spans, over the latest same weekdays, and the weekday. The model learns from earlier months, each
seen from its own first day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.warehouse import silver_rows
from tripmart.workspace import dataset_root

#: Mean daily trips are taken over so many days before the month.
SPANS = (7, 28, 84, 364)
#: And over so many latest days of the same weekday.
SAME_WEEKDAYS = (4, 12)
#: The model learns from so many months before the one to forecast.
LEARNED_MONTHS = 12
#: A quiet zone counts as so many trips a day, so that its logarithm exists.
QUIET = 0.05
FEATURES = (*(f"last_{n}" for n in SPANS), *(f"weekday_{n}" for n in SAME_WEEKDAYS))


def month_start(day: dt.date, months: int = 0) -> dt.date:
    """The first day of the month that lies so many months later."""
    years, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(years, month + 1, 1)


def daily_counts(silver: DataFrame) -> DataFrame:
    """Trips of each pickup zone and day that has any: ``zone``, ``day``, ``trips``."""
    trips = silver.where("pickup_location_id is not null")
    return trips.groupBy(F.col("pickup_location_id").alias("zone"), F.to_date("pickup_datetime").alias("day")).agg(F.count(F.lit(1)).alias("trips"))


def zone_days(counts: DataFrame, first: dt.date) -> DataFrame:
    """One row for each zone known before the month that starts at ``first`` and each day of that month.

    ``trips`` counts the day's trips, 0 if none. All features are taken from days before the month.
    """
    known = counts.where(F.col("day") < first)
    ago = F.datediff(F.lit(first), "day")
    per_day = lambda rows, days: F.coalesce(F.sum(F.when(rows, F.col("trips"))), F.lit(0)) / days
    spans = known.groupBy("zone").agg(*(per_day(ago <= n, n).alias(f"last_{n}") for n in SPANS))
    weekdays = known.where(ago <= 7 * max(SAME_WEEKDAYS)).groupBy("zone", F.dayofweek("day").alias("weekday")).agg(
        *(per_day(ago <= 7 * n, n).alias(f"weekday_{n}") for n in SAME_WEEKDAYS))
    last = month_start(first, 1) - dt.timedelta(days=1)
    grid = (spans.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
            .withColumn("weekday", F.dayofweek("day")))
    of_day = counts.where(F.col("day").between(first, last))
    log = lambda c: F.log(F.coalesce(F.col(c), F.lit(0.0)) + QUIET).alias(c)
    return grid.join(weekdays, ["zone", "weekday"], "left").join(of_day, ["zone", "day"], "left").select(
        "zone", "day", "weekday", F.coalesce("trips", F.lit(0)).alias("trips"), *(log(c) for c in FEATURES))


def demand_pipeline() -> Pipeline:
    """A regression for counts: errors weigh as they do for counts, and forecasts are never negative."""
    return Pipeline(stages=[
        OneHotEncoder(inputCol="weekday", outputCol="weekday_vector", handleInvalid="keep"),
        VectorAssembler(inputCols=[*FEATURES, "weekday_vector"], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="trips", featuresCol="features", regParam=0.01, maxIter=50),
    ])


def fit_demand(counts: DataFrame, first: dt.date) -> PipelineModel | None:
    """Learn from the months before ``first``; None if none of them has trips and days before it to learn from."""
    past = counts.where(F.col("day") < first)
    rows = zone_days(past, month_start(first, -1))
    for back in range(2, LEARNED_MONTHS + 1):
        rows = rows.unionByName(zone_days(past, month_start(first, -back)))
    if rows.where("trips > 0").isEmpty():
        return None
    return demand_pipeline().fit(rows)


def forecast_demand(silver: DataFrame, first: dt.date, folder: str) -> DataFrame:
    """The trips and their forecast for each zone and day of the month that starts at ``first``.

    Returns ``pickup_location_id``, ``pickup_date``, ``trips`` and ``predicted_trips``. The daily counts and the fitted model
    are stored in ``folder``. Without earlier months to learn from, the mean of the last days before the month is taken.
    """
    spark = silver.sparkSession
    daily_counts(silver).write.mode("overwrite").parquet(f"{folder}/daily_counts")
    counts = spark.read.parquet(f"{folder}/daily_counts")
    days, model = zone_days(counts, first), fit_demand(counts, first)
    usual: Column = F.exp(f"last_{SPANS[1]}") - QUIET
    if model:
        model.write().overwrite().save(f"{folder}/model")
        # No day is expected to have many times the trips that the zone ever averaged.
        most = 10 * F.exp(F.greatest(*FEATURES))
        days, usual = model.transform(days), F.least(F.col("prediction"), most)
    return days.select(F.col("zone").alias("pickup_location_id"), F.col("day").alias("pickup_date"), "trips",
                       F.greatest(usual, F.lit(0.0)).alias("predicted_trips"))


def zone_demand_forecast(spark: SparkSession, folder: str, first: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Forecast the month that starts at ``first`` for every pickup zone."""
    return forecast_demand(silver_rows(spark, folder), first, f"{dataset_root(spark, folder, 'models')}/zone_demand")
