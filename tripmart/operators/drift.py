"""How each column of a source month differs from the month before, of the same service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart import schemas
from tripmart.workspace import scratch_root

NUMBERS = {f.name: f.dataType.simpleString() for f in schemas.STANDARDIZED.fields
           if f.dataType.simpleString() in ("double", "bigint") and f.name not in ("year", "month")}
#: Values are spread over ranges, this many for each factor of e, so that no task sums up all values of a column.
RANGES = 16


def _range_of(value: Column) -> Column:
    """A whole number that never falls as the value rises."""
    size = F.floor(F.least(F.log1p(F.abs(value)), F.lit(1000.0)) * RANGES)
    return F.when(value < 0, -size - 1).otherwise(size)


def source_month_drift(standardized: DataFrame) -> DataFrame:
    """One row per source month and numeric column: missing values and the shift of the others since the month before.

    The month before is the service's latest earlier one that has rows. ``missing_share`` counts nulls and NaN.
    ``shift`` is the largest difference between the two months' shares of values up to any number
    (the Kolmogorov-Smirnov distance); null where either month has no values.

    Rows are counted per value before anything else, so frequent values cost one row per task.
    """
    label, column = ["taxi_type", "year", "month"], ["taxi_type", "year", "month", "column_name"]
    # Whole numbers are kept beside their doubles, which run together beyond 2^53.
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.when(~F.isnan(c), F.col(c)).cast("double").alias("value"),
                               (F.col(c) if kind == "bigint" else F.lit(None)).cast("long").alias("whole")) for c, kind in NUMBERS.items()))
    counts = standardized.select(*label, F.inline(cells)).groupBy(*column, "value", "whole").agg(F.count(F.lit(1)).alias("own"))
    scratch_root(standardized.sparkSession)  # where checkpoints go
    counts = counts.checkpoint()  # three ways lead on from here

    is_value = F.col("value").isNotNull()
    sizes = counts.groupBy(*column).agg(F.sum("own").alias("rows"), F.sum(F.when(is_value, F.col("own")).otherwise(0)).alias("values"))
    sizes = sizes.withColumn("missing_share", (F.col("rows") - F.col("values")) / F.col("rows"))
    of_service = Window.partitionBy("taxi_type", "column_name").orderBy("year", "month")
    sizes = sizes.select("*", *(F.lag(c).over(of_service).alias(f"{c}_before") for c in ("values", "missing_share")))

    months = sizes.select(*label).distinct()
    following = Window.partitionBy("taxi_type").orderBy("year", "month")
    later = months.select(*label, *(F.lead(c).over(following).alias(f"next_{c}") for c in ("year", "month"))).where("next_year is not null")
    values = counts.where(is_value)
    before = (values.join(later, label).select("taxi_type", F.col("next_year").alias("year"), F.col("next_month").alias("month"),
                                               "column_name", "value", "whole", F.lit(0).cast("long").alias("own"), F.col("own").alias("before")))
    both = (values.withColumn("before", F.lit(0).cast("long")).unionByName(before).groupBy(*column, "value", "whole")
            .agg(F.sum("own").alias("own"), F.sum("before").alias("before")).withColumn("range", _range_of(F.col("value"))))

    # Running sums in two steps: over the ranges, then over the values within each.
    below = Window.partitionBy(*column).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = both.groupBy(*column, "range").agg(F.sum("own").alias("own"), F.sum("before").alias("before"))
    ranges = ranges.select(*column, "range", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("own", "before")))
    upto = Window.partitionBy(*column, "range").orderBy("value", "whole").rowsBetween(Window.unboundedPreceding, 0)
    sums = both.select(*column, "range", *(F.sum(c).over(upto).alias(c) for c in ("own", "before"))).join(ranges, [*column, "range"])
    share = lambda c, total: (F.col(c) + F.col(f"{c}_below")) / F.col(total)
    shifts = (sums.join(sizes.where("values > 0 and values_before > 0"), column)
              .groupBy(*column).agg(F.max(F.abs(share("own", "values") - share("before", "values_before"))).alias("shift")))
    return sizes.join(shifts, column, "left").select(
        *column, "missing_share", (F.col("missing_share") - F.col("missing_share_before")).alias("missing_change"), "shift")
