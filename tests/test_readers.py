"""Raw text values and CSV files not written by Spark. All values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.functions.parsing import timestamp_from_text


def test_text_timestamps_do_not_depend_on_the_session_zone(spark):
    texts = {"2024-01-05": dt.datetime(2024, 1, 5), "2024-01-05 10:00": dt.datetime(2024, 1, 5, 10),
             "2024-01-05 10:00:00-05": dt.datetime(2024, 1, 5, 15), "2024-01-05T10:00:00+02:00": dt.datetime(2024, 1, 5, 8),
             "2024-01-05 10:00:00.5Z": dt.datetime(2024, 1, 5, 10, 0, 0, 500_000), "2024-02-30": None}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", timestamp_from_text(F.col("text"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r[0]: r[1] for r in rows} == texts
