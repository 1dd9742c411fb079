"""Ingest jobs over the request log, the landing listing and the source catalog.

``ingest_requests`` holds the raw request bodies, ``landed_objects`` the
landing-zone listing before a run, and ``remote_files`` what the public source
answers for each URL (status, size, publication time). The catalog stands in
for the download itself in these reports; :func:`run_incremental_ingest`
performs real downloads with :func:`tripmart.operators.ingest.fetch_to_landing`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators import ingest as ing
from tripmart.operators import listing as lst
from tripmart.plans import loads
from tripmart.sources import files as src
from tripmart.workspace import dataset_root, path_exists, read_table


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return ing.source_locations(ing.manifest(read_table(spark, folder, "ingest_requests")))


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_objects")


def _answered_pending(spark: SparkSession, folder: str) -> DataFrame:
    pend = ing.pending(_items(spark, folder), _listing(spark, folder))
    return ing.source_answers(pend, read_table(spark, folder, "remote_files"))


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return ing.manifest(read_table(spark, folder, "ingest_requests")).select(
        *ing.ITEM_KEY, "force_reprocess"
    )


def source_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _items(spark, folder).select(*ing.ITEM_KEY, "month_text", "file_name", "url", "landing_key")


def pending_partitions(spark: SparkSession, folder: str) -> DataFrame:
    pend = ing.pending(_items(spark, folder), _listing(spark, folder))
    return pend.select(*ing.ITEM_KEY, F.col("force_reprocess").alias("forced"))


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return _answered_pending(spark, folder).select(*ing.ITEM_KEY, "url", "status", "http_status", "bytes")


def land_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landing key fetched successfully by any request."""
    ok = _answered_pending(spark, folder).where(F.col("status") == "ok")
    keys = ok.groupBy("landing_key").agg(F.max("bytes").alias("size_bytes"))
    listed = _listing(spark, folder).select(F.col("path").alias("landing_key")).distinct().withColumn(
        "replaced", F.lit(True))
    return keys.join(listed, "landing_key", "left").select(
        "landing_key", "size_bytes", F.coalesce("replaced", F.lit(False)).alias("replaced")
    )


def changed_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return ing.changed_pairs(_answered_pending(spark, folder))


def reload_scope(spark: SparkSession, folder: str) -> DataFrame:
    answered = _answered_pending(spark, folder)
    new_keys = answered.where(F.col("status") == "ok").select("request_id", F.col("landing_key").alias("path"))
    return ing.reload_scope(ing.changed_pairs(answered), _listing(spark, folder), new_keys)


def replay_ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes when requests run one after another, each seeing earlier landings.

    Also stores the final landing listing (the listing plus every landed key)
    beside the warehouse.
    """
    answered = ing.source_answers(_items(spark, folder), read_table(spark, folder, "remote_files"))
    listing = _listing(spark, folder)
    outcomes = ing.replay_outcomes(answered, listing)
    final = listing.select("path").unionByName(
        outcomes.where(F.col("status") == "ok").select(F.col("landing_key").alias("path"))).distinct()
    final.write.mode("overwrite").parquet(f"{dataset_root(spark, folder, 'ingest')}/final_listing")
    return outcomes.select(*ing.ITEM_KEY, "status")


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, judged alone against the listing: status, landing key and reload flag."""
    items = _items(spark, folder)
    marked = ing.mark_landed(items, _listing(spark, folder))
    answered = ing.source_answers(marked, read_table(spark, folder, "remote_files"))
    status = F.when(~F.col("force_reprocess") & F.col("landed"), F.lit("skipped")).otherwise(F.col("status"))
    pair = Window.partitionBy("request_id", "taxi_type", "year")
    out = answered.select(*ing.ITEM_KEY, status.alias("status"), "landing_key")
    return out.select(
        *ing.ITEM_KEY,
        "status",
        F.when(F.col("status") == "ok", F.col("landing_key")).alias("landing_key"),
        F.max((F.col("status") == "ok").cast("int")).over(pair).cast("boolean").alias("reloaded"),
    )


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return lst.landing_inventory(_listing(spark, folder))


def match_files(spark: SparkSession, folder: str, pattern: str = lst.DEFAULT_PATTERN) -> DataFrame:
    return lst.match_files(_listing(spark, folder), pattern)


def path_metadata_hive(spark: SparkSession, folder: str) -> DataFrame:
    return lst.hive_labelled(_listing(spark, folder))


def path_metadata_filename(spark: SparkSession, folder: str) -> DataFrame:
    return lst.filename_labelled(_listing(spark, folder))


def skip_unlabelled_files(spark: SparkSession, folder: str) -> DataFrame:
    return lst.unlabelled_files(_listing(spark, folder))


def skip_corrupt_files(spark: SparkSession, folder: str) -> DataFrame:
    return lst.corrupt_files(_listing(spark, folder))


MARKS = "run string, taxi_type string, year bigint, loaded boolean"


def _unfinished(spark: SparkSession, marks: str) -> DataFrame:
    """(run, taxi_type, year) of every year that a run began to fetch and that isn't loaded yet."""
    if not path_exists(spark, marks):
        return spark.createDataFrame([], MARKS).drop("loaded")
    return (spark.read.schema(MARKS).parquet(marks).groupBy("run", "taxi_type", "year")
            .agg(F.bool_or("loaded").alias("loaded")).where(~F.col("loaded")).drop("loaded"))


def run_incremental_ingest(spark: SparkSession, requests: DataFrame, landing_root: str, table_path: str,
                           state_root: str, base: str = ing.schemas.DEFAULT_SOURCE_BASE,
                           opener: ing.Opener = ing.http_open, parallelism: int | None = None) -> DataFrame:
    """Land the missing months of every request and reload the years that changed.

    Items already present in the landing folder are skipped unless forced; each
    remaining file is fetched once on the executors and landed unchanged under its
    key; then every month of each (service, year) that received a file is reloaded
    into the source-month table.

    The years to fetch are marked beside the table first, and cleared once they are
    loaded. A run that finds years marked by a stopped one reloads them too, so
    months that were landed but not loaded aren't lost, nor fetched again. One run at
    a time may write to a table. ``state_root`` keeps the run's items, fetch
    outcomes and report. Returns the report: one row per request and item.
    """
    state, marks = state_root.rstrip("/"), f"{table_path.rstrip('/')}/_to_load"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{state}/{name}")
        return spark.read.parquet(f"{state}/{name}")

    listing = src.list_landing(spark, landing_root).select("path") if path_exists(spark, landing_root) else \
        spark.createDataFrame([], "path string")
    # Stored before anything lands, as the listing changes then.
    items = stored(ing.mark_landed(ing.source_locations(ing.manifest(requests), base), listing), "items")
    landed_years = src.with_labels(listing).select("taxi_type", "year").distinct()
    resumed = stored(_unfinished(spark, marks).join(landed_years, ["taxi_type", "year"], "left_semi")
                     .select("taxi_type", "year").distinct(), "resumed_years")

    todo = items.where(~F.col("landed") | F.col("force_reprocess"))
    (todo.select(F.lit(uuid.uuid4().hex).alias("run"), "taxi_type", "year", F.lit(False).alias("loaded")).distinct()
     .write.mode("append").parquet(marks))
    fetched = stored(ing.fetch_to_landing(todo.select("url", "landing_key").distinct(), landing_root, opener,
                                          parallelism=parallelism), "fetch_outcomes")

    skipped = F.col("landed") & ~F.col("force_reprocess")
    judged = items.join(fetched.select("landing_key", "status"), "landing_key", "left").select(
        *ing.ITEM_KEY, F.when(skipped, F.lit("skipped")).otherwise(F.col("status")).alias("status"), "landing_key")
    pair = Window.partitionBy("request_id", "taxi_type", "year")
    arrived = F.max((F.col("status") == "ok").cast("int")).over(pair).cast("boolean")
    report = stored(judged.join(resumed.withColumn("resumed", F.lit(True)), ["taxi_type", "year"], "left").select(
        *ing.ITEM_KEY, "status", F.when(F.col("status") == "ok", F.col("landing_key")).alias("landing_key"),
        (arrived | F.coalesce("resumed", F.lit(False))).alias("reloaded")), "ingest_report")

    # One row per (service, year): a handful, needed on the driver to plan the reloads.
    changed = report.where("reloaded").select("taxi_type", "year").union(resumed).distinct().collect()
    if changed:
        loads.reload_source_years(spark, landing_root, table_path, {(r["taxi_type"], int(r["year"])) for r in changed})
    _unfinished(spark, marks).withColumn("loaded", F.lit(True)).write.mode("append").parquet(marks)
    return report


def ingest_and_load(spark: SparkSession, requests: DataFrame, landing_root: str, table_path: str, state_root: str,
                    base: str = ing.schemas.DEFAULT_SOURCE_BASE) -> DataFrame:
    """Run all requests, then tell what became of each requested (service, year, month).

    ``status`` is ``loaded``, ``unreadable`` (landed, but not a whole Parquet file, so
    without rows), ``not_found`` or ``error`` (neither landed). Landed files come with their
    key, size and SHA-256, and with the rows that the table holds for their month.
    """
    report = run_incremental_ingest(spark, requests, landing_root, table_path, state_root, base)
    month = ["taxi_type", "year", "month"]
    keys = ing.source_locations(ing.manifest(requests), base).select(*month, "landing_key").distinct()
    outcomes = report.groupBy(*month).agg(F.bool_or(F.col("status").isin("ok", "skipped")).alias("landed"),
                                          F.min("status").alias("status"))
    # Spark lists no empty files: what landed without being listed is empty.
    if path_exists(spark, landing_root):
        checked = src.checked_files(spark, landing_root).select("path", F.col("error").isNull().alias("readable"))
        facts = src.file_digests(src.list_landing(spark, landing_root)).join(checked, "path").withColumnRenamed("path", "landing_key")
    else:  # nothing ever arrived
        facts = spark.createDataFrame([], "landing_key string, size_bytes bigint, sha256 string, readable boolean")
    if loads.has_source_months(spark, table_path):
        rows = loads.read_source_month_table(spark, table_path).groupBy(*month).agg(F.count(F.lit(1)).alias("table_rows"))
    else:
        rows = spark.createDataFrame([], "taxi_type string, year bigint, month bigint, table_rows bigint")
    landed = lambda c: F.when(F.col("landed"), c)
    return (outcomes.join(keys, month).join(facts, "landing_key", "left").join(rows, month, "left").select(
        *month,
        F.when(~F.col("landed"), F.col("status")).when(F.col("readable"), "loaded").otherwise("unreadable").alias("status"),
        landed(F.col("landing_key")).alias("landing_key"),
        landed(F.coalesce("size_bytes", F.lit(0))).cast("long").alias("size_bytes"),
        landed(F.coalesce("sha256", F.sha2(F.lit(""), 256))).alias("sha256"),
        F.coalesce("table_rows", F.lit(0)).cast("long").alias("table_rows")))
