"""Warehouse jobs: raw trip rows to silver, dimensions, fact and metrics.

The raw trip tables hold the rows of the monthly trip files, one table per
file layout, each row carrying the landing path of its file in
``source_file``. Standardizing them directly is equivalent to reading the
landed files, without the round trip through storage.

Each job below takes the folder holding the input tables, writes the table it
is named after under the session's shared scratch folder, and returns that
table as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.operators import standardize as st
from tripmart.operators import warehouse as wh
from tripmart.sinks import tables as sink
from tripmart.sources import files as src
from tripmart.workspace import dataset_root, read_table

TRIP_TABLES = ("yellow_trip_rows", "green_trip_rows", "text_trip_rows")


def flagged_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled raw row, standardized, with its source file and reject flag."""
    parts = [st.standardize_with_rejects(src.with_file_labels(read_table(spark, folder, name)), label=src.LABEL_COLS) for name in TRIP_TABLES]
    return reduce(DataFrame.unionByName, parts)


def standardized_with_source(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized rows plus the path of the file each came from."""
    return st.kept_rows(flagged_trip_rows(spark, folder))


def standardized_rows(spark: SparkSession, folder: str) -> DataFrame:
    return st.standard_columns(standardized_with_source(spark, folder))


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    return wh.silver_trips(standardized_rows(spark, folder))


def fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return fact_from_silver(spark, silver_rows(spark, folder))


def fact_from_silver(spark: SparkSession, silver: DataFrame) -> DataFrame:
    """Fact rows keyed by the rules of the generated date and time dimensions (no join needed)."""
    return wh.fact_trips_keyed(silver)


def zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return wh.dim_locations(read_table(spark, folder, "zone_lookup"))


class Warehouse:
    """The nine warehouse tables stored under one root folder."""

    LAYOUT = {
        "silver_trips": schemas.SILVER,
        "dim_date": schemas.DIM_DATE,
        "dim_time": schemas.DIM_TIME,
        "dim_locations": schemas.DIM_LOCATIONS,
        "dim_payments": schemas.DIM_PAYMENTS,
        "dim_rate_types": schemas.DIM_RATE_TYPES,
        "dim_taxi_types": schemas.DIM_TAXI_TYPES,
        "fact_trips": schemas.FACT,
        "trip_metrics": schemas.TRIP_METRICS,
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stored: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, aligned: bool = False) -> None:
        """Replace one table.

        ``aligned``: the rows come from a table already partitioned by day, so a
        day-partitioned table is written without a shuffle.
        """
        self._write(name, df, self.path(name), aligned)
        self.stored.pop(name, None)

    def _write(self, name: str, df: DataFrame, path: str, aligned: bool = False) -> None:
        if name == "silver_trips":
            sink.write_daily(df, path, "overwrite", sort_cols=("pickup_location_id", "payment_type"))
        elif name == "fact_trips":
            sink.write_partitioned(df, path, "pickup_date",
                                   ("pickup_location_id", "dropoff_location_id", "payment_id"), aligned=aligned)
        elif name in ("dim_date",):
            sink.replace_small_table(df, path, ("full_date",))
        elif name in ("dim_time",):
            sink.replace_small_table(df, path, ("time_value",))
        elif name.startswith("dim_"):
            sink.replace_small_table(df, path)
        else:
            sink.replace_table(df, path)

    def read(self, name: str) -> DataFrame:
        """The table as this object last wrote it; its files are listed once."""
        if name not in self.stored:
            read = sink.read_daily if name == "silver_trips" else sink.read_with_schema
            self.stored[name] = read(self.spark, self.path(name), self.LAYOUT[name])
        return self.stored[name]

    def replace(self, name: str, df: DataFrame, aligned: bool = False) -> DataFrame:
        self.write(name, df, aligned)
        return self.read(name)

    def refresh(self, standardized: DataFrame, zone_lookup: DataFrame) -> DataFrame:
        """Rebuild all nine tables in dependency order and report their row counts.

        Silver is built first; the fact reads silver as stored and the metrics
        read the fact as stored. A failure leaves the tables already rebuilt in
        place.
        """
        spark = self.spark
        silver = self.replace("silver_trips", wh.silver_trips(standardized))
        dates = self.replace("dim_date", wh.dim_date(spark))
        times = self.replace("dim_time", wh.dim_time(spark))
        self.write("dim_locations", wh.dim_locations(zone_lookup))
        self.write("dim_payments", wh.dim_payments(silver))
        self.write("dim_rate_types", wh.dim_rate_types(silver))
        self.write("dim_taxi_types", wh.dim_taxi_types(spark))
        days = wh.calendar_days(schemas.CALENDAR_START, schemas.CALENDAR_END)
        # The fact looks its keys up in the stored dimensions (broadcast, bounded by the calendar). Stored
        # silver is partitioned by pickup day, which is the fact's pickup_date, so the write needs no shuffle.
        fact = self.replace("fact_trips", wh.fact_trips(silver, dates, times, date_rows=days), aligned=True)
        self.write("trip_metrics", wh.trip_metrics(fact))
        return self.row_counts()

    def row_counts(self) -> DataFrame:
        """Rows of each stored table."""
        counts = [(name, self.read(name).count()) for name in schemas.WAREHOUSE_TABLES]
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")


def warehouse_for(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, dataset_root(spark, folder, "warehouse"))


def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the silver table (partitioned by pickup day) and return it."""
    return warehouse_for(spark, folder).replace("silver_trips", silver_rows(spark, folder))


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the fact table (partitioned by pickup_date) and return it."""
    return warehouse_for(spark, folder).replace("fact_trips", fact_rows(spark, folder))


def trip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the trip metrics table and return it."""
    return warehouse_for(spark, folder).replace("trip_metrics", wh.trip_metrics(fact_rows(spark, folder)))


def dim_locations(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).replace("dim_locations", zone_dimension(spark, folder))


def dim_payments(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).replace("dim_payments", wh.dim_payments(silver_rows(spark, folder)))


def dim_rate_types(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).replace("dim_rate_types", wh.dim_rate_types(silver_rows(spark, folder)))


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the nine warehouse tables from the standardized trips; one row count per table."""
    return warehouse_for(spark, folder).refresh(
        standardized_rows(spark, folder), read_table(spark, folder, "zone_lookup")
    )


def metrics_for_flagship(spark: SparkSession, folder: str) -> DataFrame:
    """Trip metrics computed without storing any table: the quick end-to-end check."""
    return wh.trip_metrics(fact_rows(spark, folder))

