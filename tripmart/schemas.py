"""Table schemas and the default domain rules of the trip warehouse.

Every rule that decides a value (column aliases, code labels, bin edges,
calendar bounds) lives here as plain data so the operators can be reused on
other trip tables by passing different rules.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

L = T.LongType()
D = T.DoubleType()
S = T.StringType()
TS = T.TimestampNTZType()
DT = T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The conformed table every raw layout is mapped onto.
STANDARDIZED = struct(
    ("vendor_id", L),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("passenger_count", L),
    ("trip_distance", D),
    ("rate_code_id", L),
    ("payment_type", L),
    ("fare_amount", D),
    ("extra", D),
    ("tip_amount", D),
    ("total_amount", D),
    ("pickup_location_id", L),
    ("dropoff_location_id", L),
    ("trip_type", L),
    ("taxi_type", S),
    ("year", L),
    ("month", L),
)

# Columns taken from the file path rather than the file body.
PATH_LABEL_COLUMNS = ("taxi_type", "year", "month")

SILVER = struct(
    ("trip_id", S),
    ("vendor_id", L),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("pickup_location_id", L),
    ("dropoff_location_id", L),
    ("passenger_count", L),
    ("trip_distance", D),
    ("fare_amount", D),
    ("tip_amount", D),
    ("total_amount", D),
    ("taxi_type", S),
    ("trip_type", L),
    ("rate_code_id", L),
    ("payment_type", L),
    ("trip_duration_minutes", D),
)

FACT = struct(
    ("trip_id", S),
    ("vendor_id", L),
    ("taxi_type_id", S),
    ("passenger_count", L),
    ("trip_distance", D),
    ("trip_duration_minutes", D),
    ("tip_amount", D),
    ("fare_amount", D),
    ("total_amount", D),
    ("payment_id", L),
    ("rate_code_id", L),
    ("pickup_date_id", L),
    ("pickup_time_id", L),
    ("dropoff_date_id", L),
    ("dropoff_time_id", L),
    ("pickup_location_id", L),
    ("dropoff_location_id", L),
    ("pickup_date", DT),
)

TRIP_METRICS = struct(
    ("trip_id", S),
    ("trip_duration_bin", S),
    ("distance_bin", S),
    ("fare_amount_bin", S),
    ("tip_amount_bin", S),
    ("tip_percentage", D),
)

DIM_DATE = struct(
    ("date_id", L),
    ("full_date", DT),
    ("year", L),
    ("quarter", S),
    ("month", L),
    ("day", L),
    ("day_of_week", S),
    ("day_category", S),
)

DIM_TIME = struct(
    ("time_id", L),
    ("time_value", S),
    ("hour", L),
    ("time_of_day_category", S),
)

DIM_LOCATIONS = struct(
    ("location_id", L),
    ("borough", S),
    ("zone", S),
    ("service_zone", S),
)

DIM_PAYMENTS = struct(("payment_id", L), ("payment_method", S))
DIM_RATE_TYPES = struct(("rate_id", L), ("rate_type", S))
DIM_TAXI_TYPES = struct(("taxi_type_id", L), ("taxi_type", S))

ZONE_LOOKUP = struct(
    ("LocationID", L),
    ("Borough", S),
    ("Zone", S),
    ("service_zone", S),
)

# Raw column names that are renamed on standardization; matching is exact,
# letter case counting. Names not listed keep their own name.
COLUMN_ALIASES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}

# Integer columns, in the order used to name the column that rejects a row.
INTEGER_COLUMNS = (
    "vendor_id",
    "passenger_count",
    "rate_code_id",
    "payment_type",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_type",
)

# Path labels: service folders first, then a trip-data file name.
HIVE_LABEL_PATTERN = r"taxi_type=(\w+)/year=(\d{4})/month=(\d{1,2})"
FILENAME_LABEL_PATTERN = r"(\w+)_tripdata_(\d{4})-(\d{2})"

# Codes written in place of a missing rate code and payment type.
DEFAULT_RATE_CODE = 99
DEFAULT_PAYMENT_TYPE = 0

# Payment type labels; any other code is "Other".
PAYMENT_LABELS = {
    0: "Unknown",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Rate code labels; any other code is "Other".
RATE_LABELS = {
    0: "Unknown",
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
OTHER_LABEL = "Other"

# The two services of the taxi type dimension.
TAXI_TYPES = ((1, "Green Taxi"), (2, "Yellow Taxi"))

# Parts of the day by hour, checked in this order; other hours are "Midnight".
DAY_PARTS = (
    (5, 11, "Morning"),
    (12, 16, "Afternoon"),
    (17, 20, "Evening"),
    (21, 23, "Night"),
)
DAY_PART_OTHER = "Midnight"

# Metric bins: (low, high, label) ranges include both ends, first match wins,
# and a value matching no range gets the fallback label.
DURATION_BINS = ((None, 10, "short", "lt"), (10, 30, "medium", "between"))
DURATION_OTHER = "long"
DISTANCE_BINS = ((None, 2, "0-2 miles", "lt"), (2, 5, "2-5 miles", "between"))
DISTANCE_OTHER = "5+ miles"
FARE_BINS = ((None, 10, "low", "lt"), (10, 30, "medium", "between"))
FARE_OTHER = "high"
TIP_BINS = ((0, 0, "no tip", "eq"), (0.01, 2, "low", "between"), (2.01, 5, "standard", "between"))
TIP_OTHER = "generous"

# Calendar of the date dimension and the key offsets of both dimensions.
CALENDAR_START = _dt.date(2010, 1, 1)
CALENDAR_END = _dt.date(2030, 12, 31)
DATE_KEY_BASE = 1001
TIME_KEY_BASE = 2001

# Services and months requested when an ingest request leaves them out.
DEFAULT_SERVICES = ("yellow", "green")
ALL_MONTHS = tuple(range(1, 13))

# Where fetched files come from and where they land.
DEFAULT_SOURCE_BASE = "https://trips.example.org/trip-data/"
LANDING_PREFIX = "landing/"
FETCH_TIMEOUT_SECONDS = 120

# Text written for a null field inside the surrogate trip key.
KEY_NULL_TEXT = "_dbt_utils_surrogate_key_null_"
KEY_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "total_amount",
)

# The nine warehouse tables in build order.
WAREHOUSE_TABLES = (
    "silver_trips",
    "dim_date",
    "dim_time",
    "dim_locations",
    "dim_payments",
    "dim_rate_types",
    "dim_taxi_types",
    "fact_trips",
    "trip_metrics",
)
