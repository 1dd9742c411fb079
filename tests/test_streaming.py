"""Streams of silver and fact rows keep the fact and metrics tables equal to the batch jobs across restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import normalized
from tripmart import schemas
from tripmart.operators import warehouse as wh
from tripmart.plans import warehouse
from tripmart.streaming.warehouse import read_appended, run_fact_stream, run_metrics_stream


def test_fact_and_metrics_streams_restart_without_loss_or_repeats(spark, tables, tmp_path):
    silver = warehouse.silver_rows(spark, tables)
    early = F.col("pickup_datetime") < F.lit("2024-01-01").cast("timestamp_ntz")
    silver_in, fact_out, metrics_out = (str(tmp_path / n) for n in ("silver_in", "fact_out", "metrics_out"))
    fact_cp, metrics_cp = str(tmp_path / "fact_cp"), str(tmp_path / "metrics_cp")

    silver.where(early).write.parquet(silver_in)
    run_fact_stream(spark, silver_in, fact_out, fact_cp, files_per_batch=200)
    run_metrics_stream(spark, fact_out, metrics_out, metrics_cp, files_per_batch=200)
    first = read_appended(spark, fact_out, schemas.FACT).count()
    assert first == silver.where(early).count()

    silver.where(~early).write.mode("append").parquet(silver_in)
    for _ in range(2):  # a restart with nothing new changes nothing
        run_fact_stream(spark, silver_in, fact_out, fact_cp, files_per_batch=200)
        run_metrics_stream(spark, fact_out, metrics_out, metrics_cp, files_per_batch=200)

    fact = read_appended(spark, fact_out, schemas.FACT)
    assert normalized(fact.collect()) == normalized(warehouse.fact_rows(spark, tables).collect())
    metrics = read_appended(spark, metrics_out, schemas.TRIP_METRICS)
    assert normalized(metrics.collect()) == normalized(wh.trip_metrics(warehouse.fact_rows(spark, tables)).collect())
