"""A warehouse that readers see change all at once, and that takes in new months without a rebuild.

Every load writes folders of its own, ``<root>/<table>/load=<name>``, and never touches stored ones. Last it writes a
release: the list of loads that count from now on. Readers follow the newest release, so they find either all of
a load's tables or none. A load that stopped goes on under the same name with the first table that isn't finished.
Only one load runs at a time. Folders of loads that no longer count can be removed by hand.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators import warehouse as wh
from tripmart.plans.warehouse import Warehouse
from tripmart.sinks import tables as sink
from tripmart.workspace import names_in, path_exists

TABLES = {"standardized_trips": schemas.STANDARDIZED, **Warehouse.LAYOUT}
#: Every load brings the codes it holds; the other dimensions come with a refresh.
CODE_TABLES = ("dim_payments", "dim_rate_types")
FIXED_TABLES = ("dim_date", "dim_time", "dim_locations", "dim_taxi_types")


class Load(NamedTuple):
    """A load with the source months it holds, as (year, month); a refresh holds all months there were."""
    name: str
    refresh: bool
    months: list[tuple[int, int]]


class _Folders(Warehouse):
    """The tables of one load."""

    def __init__(self, spark: SparkSession, root: str, name: str, finished: Callable[[str], None] | None):
        super().__init__(spark, root)
        self.name, self.finished = name, finished

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/load={self.name}"

    def keep(self, table: str, rows: Callable[[], DataFrame], aligned: bool = False) -> DataFrame:
        """The stored table, written first unless an earlier run has finished it."""
        if not path_exists(self.spark, f"{self.path(table)}/_SUCCESS"):
            if table == "standardized_trips":
                # Only read as a whole, so it isn't dealt out by day.
                sink.replace_table(rows(), self.path(table))
            else:
                self.write(table, rows(), aligned)
            if self.finished:
                self.finished(table)
        return sink.read_loads(self.spark, f"{self.root}/{table}", [self.name], TABLES[table]).drop("load")


class ReleasedWarehouse:
    """The standardized trips and the nine warehouse tables under one root, as of the newest release."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _releases(self) -> list[str]:
        folder = f"{self.root}/_releases"
        return [f"{folder}/{n}" for n in names_in(self.spark, folder) if path_exists(self.spark, f"{folder}/{n}/_SUCCESS")]

    def loads(self) -> list[Load]:
        """The loads that count now, the refresh first; none before the first release."""
        releases = self._releases()
        rows = self.spark.read.parquet(releases[-1]).orderBy("place").collect() if releases else []
        return [Load(r["name"], r["refresh"], [tuple(m) for m in r["months"]]) for r in rows]

    def _release(self, loads: list[Load]) -> None:
        rows = [(i, *load) for i, load in enumerate(loads)]
        ddl = "place int, name string, refresh boolean, months array<struct<year: bigint, month: bigint>>"
        number = int(names_in(self.spark, f"{self.root}/_releases")[-1]) + 1 if self._releases() else 1
        self.spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_releases/{number:08d}")

    def read(self, table: str) -> DataFrame:
        """A table as released."""
        loads = self.loads()
        if not loads:
            raise LookupError(f"no release of {self.root} yet")
        names = [load.name for load in loads if load.refresh or table not in FIXED_TABLES]
        rows = sink.read_loads(self.spark, f"{self.root}/{table}", names, TABLES[table]).drop("load")
        return rows.distinct() if table in CODE_TABLES else rows

    def row_counts(self) -> DataFrame:
        """Rows of each of the nine tables as released."""
        counts = [self.read(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t in schemas.WAREHOUSE_TABLES]
        rows = [tuple(c.first()) for c in counts]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def _trip_tables(self, load: _Folders, standardized: DataFrame) -> None:
        stored = load.keep("standardized_trips", lambda: standardized)
        silver = load.keep("silver_trips", lambda: wh.silver_trips(stored))
        load.keep("dim_payments", lambda: wh.dim_payments(silver))
        load.keep("dim_rate_types", lambda: wh.dim_rate_types(silver))
        # Silver is partitioned by pickup day, as the fact is, so the fact is written without a shuffle.
        fact = load.keep("fact_trips", lambda: wh.fact_trips_keyed(silver), aligned=True)
        load.keep("trip_metrics", lambda: wh.trip_metrics(fact))

    def refresh(self, name: str, standardized: DataFrame, zone_lookup: DataFrame,
                finished: Callable[[str], None] | None = None) -> None:
        """Build all tables anew from all standardized trips and release them together.

        A refresh that stopped goes on when it is called again under its name with the same rows; one that was released
        does nothing. ``finished`` is told each table as soon as it is complete.
        """
        _check_name(name)
        if any(load.name == name for load in self.loads()):
            return
        load = _Folders(self.spark, self.root, name, finished)
        self._trip_tables(load, standardized)
        load.keep("dim_date", lambda: wh.dim_date(self.spark))
        load.keep("dim_time", lambda: wh.dim_time(self.spark))
        load.keep("dim_locations", lambda: wh.dim_locations(zone_lookup))
        load.keep("dim_taxi_types", lambda: wh.dim_taxi_types(self.spark))
        months = sink.read_loads(self.spark, f"{self.root}/standardized_trips", [name], schemas.STANDARDIZED).select("year", "month").distinct()
        self._release([Load(name, True, sorted(tuple(r) for r in months.collect()))])

    def add_month(self, name: str, year: int, month: int, standardized: DataFrame,
                  finished: Callable[[str], None] | None = None) -> None:
        """Take in the standardized trips of one source month, of all services, beside what is stored.

        Only the new rows are read and written, whatever days they fall on. A month that came alone before is replaced; one
        that a refresh holds can't be, since its rows lie among others there. Calling again under the same name finishes a
        stopped load and changes nothing after the release.
        """
        _check_name(name)
        loads = self.loads()
        if not any(load.refresh for load in loads):
            raise LookupError(f"{self.root} needs a refresh before it can take in months")
        if any(load.name == name for load in loads):
            return
        if any(load.refresh and (year, month) in load.months for load in loads):
            raise ValueError(f"{year}-{month:02d} is part of the last refresh; refresh again to replace it")
        own = standardized.where((F.col("year") == year) & (F.col("month") == month))
        self._trip_tables(_Folders(self.spark, self.root, name, finished), own)
        self._release([load for load in loads if load.months != [(year, month)] or load.refresh] + [Load(name, False, [(year, month)])])

    def trips_added(self, name: str) -> DataFrame:
        """Fact trips of every pickup date: ``trips_before`` from other loads and ``trips_added`` by the named one."""
        rows = sink.read_loads(self.spark, f"{self.root}/fact_trips", [load.name for load in self.loads()], schemas.FACT)
        added = F.col("load") == name
        return rows.groupBy("pickup_date").agg(F.count_if(~added).alias("trips_before"), F.count_if(added).alias("trips_added"))


def _check_name(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z][\w.-]*", name):
        raise ValueError(f"a load's name starts with a letter, then come letters, digits and _.-: {name!r}")
