"""DuckDB statements of the warehouse tables, over the raw trip tables.

Each constant is one self-contained query over views named like the input
tables (yellow_trip_rows, green_trip_rows, text_trip_rows, zone_lookup). They
state the same rules as the Spark jobs in a second engine and are used to test
those jobs.
"""

from __future__ import annotations

KEY_NULL = "_dbt_utils_surrogate_key_null_"
HIVE = r"taxi_type=(\w+)/year=(\d{4})/month=(\d{1,2})"
FILENAME = r"(\w+)_tripdata_(\d{4})-(\d{2})"
NUMBER_TEXT = r"^\s*[+-]?(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?\s*$"
TIMESTAMP_TEXT = r"^\s*\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)?\s*$"
OFFSET_SUFFIX = r"(Z|z|[+-]\d{2}(:?\d{2})?)\s*$"


def _text_double(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{NUMBER_TEXT}') "
        f"THEN TRY_CAST(regexp_replace({c}, '[\\s_]', '', 'g') AS DOUBLE) "
        f"WHEN regexp_full_match(lower({c}), '^\\s*\\+?(inf|infinity)\\s*$') THEN 'inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({c}), '^\\s*-(inf|infinity)\\s*$') THEN '-inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({c}), '^\\s*[+-]?nan\\s*$') THEN 'nan'::DOUBLE END)"
    )


def _int_of_double(d: str) -> str:
    return f"(CASE WHEN isinf({d}) OR isnan({d}) THEN NULL ELSE TRY_CAST(trunc({d}) AS BIGINT) END)"


def _inf(d: str) -> str:
    return f"coalesce(isinf({d}), false)"


def _text_ts(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{TIMESTAMP_TEXT}') THEN "
        f"CASE WHEN regexp_matches({c}, '{OFFSET_SUFFIX}') "
        f"THEN make_timestamp(epoch_us(TRY_CAST(trim({c}) AS TIMESTAMPTZ))) "
        f"ELSE TRY_CAST(trim({c}) AS TIMESTAMP) END END)"
    )


def _label(group: int, cast: str = "") -> str:
    hive = f"NULLIF(regexp_extract(source_file, '{HIVE}', {group}), '')"
    name = f"NULLIF(regexp_extract(source_file, '{FILENAME}', {group}), '')"
    expr = f"(CASE WHEN regexp_matches(source_file, '{HIVE}') THEN {hive} ELSE {name} END)"
    return f"CAST({expr} AS {cast})" if cast else expr


LABELS = f"{_label(1)} AS taxi_type, {_label(2, 'BIGINT')} AS year, {_label(3, 'BIGINT')} AS month"

INTEGER_ORDER = ("vendor_id", "passenger_count", "rate_code_id", "payment_type", "pickup_location_id",
                 "dropoff_location_id", "trip_type")


def _reject(flags: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {flags[c]} THEN '{c}'" for c in INTEGER_ORDER if c in flags)
    return f"(CASE {whens} ELSE NULL END)" if whens else "CAST(NULL AS VARCHAR)"


_YELLOW = f"""
SELECT CAST(VendorID AS BIGINT) AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, {_int_of_double('passenger_count')} AS passenger_count,
       trip_distance, {_int_of_double('RatecodeID')} AS rate_code_id, CAST(payment_type AS BIGINT) AS payment_type,
       fare_amount, extra, tip_amount, total_amount, CAST(PULocationID AS BIGINT) AS pickup_location_id,
       CAST(DOLocationID AS BIGINT) AS dropoff_location_id, CAST(NULL AS BIGINT) AS trip_type, {LABELS},
       source_file, {_reject({'passenger_count': _inf('passenger_count'), 'rate_code_id': _inf('RatecodeID')})}
       AS reject_column
FROM yellow_trip_rows"""

_GREEN = f"""
SELECT CAST(VendorID AS BIGINT) AS vendor_id, lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime, CAST(passenger_count AS BIGINT) AS passenger_count,
       trip_distance, CAST(RatecodeID AS BIGINT) AS rate_code_id, {_int_of_double('payment_type')} AS payment_type,
       fare_amount, extra, tip_amount, total_amount, CAST(PULocationID AS BIGINT) AS pickup_location_id,
       CAST(DOLocationID AS BIGINT) AS dropoff_location_id, {_int_of_double('trip_type')} AS trip_type, {LABELS},
       source_file, {_reject({'payment_type': _inf('payment_type'), 'trip_type': _inf('trip_type')})} AS reject_column
FROM green_trip_rows"""

_TEXT_INT = {
    "vendor_id": "VendorID", "passenger_count": "passenger_count", "rate_code_id": "RatecodeID",
    "payment_type": "payment_type", "pickup_location_id": "PULocationID", "dropoff_location_id": "DOLocationID",
    "trip_type": "trip_type",
}
_TEXT_DOUBLE = ("trip_distance", "fare_amount", "extra", "tip_amount", "total_amount")


def _text_select() -> str:
    ints = {k: _int_of_double(_text_double(v)) for k, v in _TEXT_INT.items()}
    flags = {k: _inf(_text_double(v)) for k, v in _TEXT_INT.items()}
    dbl = {k: _text_double(k) for k in _TEXT_DOUBLE}
    # Both pickup layouts are present; the later (lpep_) columns win, even when null.
    return f"""
SELECT {ints['vendor_id']} AS vendor_id, {_text_ts('lpep_pickup_datetime')} AS pickup_datetime,
       {_text_ts('lpep_dropoff_datetime')} AS dropoff_datetime, {ints['passenger_count']} AS passenger_count,
       {dbl['trip_distance']} AS trip_distance, {ints['rate_code_id']} AS rate_code_id,
       {ints['payment_type']} AS payment_type, {dbl['fare_amount']} AS fare_amount, {dbl['extra']} AS extra,
       {dbl['tip_amount']} AS tip_amount, {dbl['total_amount']} AS total_amount,
       {ints['pickup_location_id']} AS pickup_location_id, {ints['dropoff_location_id']} AS dropoff_location_id,
       {ints['trip_type']} AS trip_type, {LABELS}, source_file, {_reject(flags)} AS reject_column
FROM text_trip_rows"""


# Every labelled raw row with its file and, for a row to reject, the first integer column holding infinity.
FLAGGED_ROWS_SQL = f"""
SELECT * FROM ({_YELLOW}
UNION ALL {_GREEN}
UNION ALL {_text_select()}) AS raw_rows
WHERE taxi_type IS NOT NULL"""

STANDARD_COLUMNS = ("vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id, "
                    "payment_type, fare_amount, extra, tip_amount, total_amount, pickup_location_id, "
                    "dropoff_location_id, trip_type, taxi_type, year, month")

STANDARDIZED_ROWS_SQL = f"SELECT {STANDARD_COLUMNS} FROM ({FLAGGED_ROWS_SQL}) AS f WHERE reject_column IS NULL"
STANDARDIZED_WITH_SOURCE_SQL = (
    f"SELECT {STANDARD_COLUMNS}, source_file FROM ({FLAGGED_ROWS_SQL}) AS f WHERE reject_column IS NULL")


def _ts_text(ts: str) -> str:
    us = f"((epoch_us({ts}) % 1000000 + 1000000) % 1000000)"
    return (f"(strftime({ts}, '%Y-%m-%d %H:%M:%S') || CASE WHEN {us} = 0 THEN '' "
            f"WHEN {us} % 1000 = 0 THEN '.' || lpad(CAST({us} // 1000 AS VARCHAR), 3, '0') "
            f"ELSE '.' || lpad(CAST({us} AS VARCHAR), 6, '0') END || '+00')")


def _dbl_text(x: str) -> str:
    c = f"CAST({x} AS VARCHAR)"
    sci = r"^(-?)(\d+)(?:\.(\d+))?e([+-]\d+)$"
    whole = f"regexp_extract({c}, '{sci}', 2)"
    digits0 = f"rtrim({whole} || regexp_extract({c}, '{sci}', 3), '0')"
    digits = f"(CASE WHEN {digits0} = '' THEN '0' ELSE {digits0} END)"
    point = f"(length({whole}) + CAST(regexp_extract({c}, '{sci}', 4) AS INTEGER))"
    sign = f"regexp_extract({c}, '{sci}', 1)"
    expanded = (f"{sign} || CASE WHEN {point} <= 0 THEN '0.' || repeat('0', -{point}) || {digits} "
                f"WHEN {point} >= length({digits}) THEN {digits} || repeat('0', {point} - length({digits})) "
                f"ELSE left({digits}, {point}) || '.' || substr({digits}, {point} + 1) END")
    return (f"(CASE WHEN isnan({x}) THEN 'nan' WHEN {x} = 'inf'::DOUBLE THEN 'inf' "
            f"WHEN {x} = '-inf'::DOUBLE THEN '-inf' "
            f"WHEN {x} = 0 THEN CASE WHEN signbit({x}) THEN '-0' ELSE '0' END "
            f"WHEN contains({c}, 'e') THEN {expanded} "
            f"WHEN ends_with({c}, '.0') THEN left({c}, length({c}) - 2) ELSE {c} END)")


TRIP_ID = (f"md5(concat_ws('-', coalesce(CAST(vendor_id AS VARCHAR), '{KEY_NULL}'), "
           f"coalesce({_ts_text('pickup_datetime')}, '{KEY_NULL}'), "
           f"coalesce({_ts_text('dropoff_datetime')}, '{KEY_NULL}'), "
           f"coalesce(CAST(pickup_location_id AS VARCHAR), '{KEY_NULL}'), "
           f"coalesce(CAST(dropoff_location_id AS VARCHAR), '{KEY_NULL}'), "
           f"coalesce({_dbl_text('total_amount')}, '{KEY_NULL}')))")

# NaN is above every number in DuckDB, so it is tested first.
VALID = ("passenger_count > 0 AND (CASE WHEN isnan(fare_amount) THEN false ELSE fare_amount > 0 END) "
         "AND (CASE WHEN isnan(trip_distance) THEN false ELSE trip_distance > 0 END) "
         "AND dropoff_datetime > pickup_datetime")

# The standardized rows are materialized first: pushing the NaN tests below the
# union into the file scans lets NaN distances through in DuckDB.
SILVER_TRIPS_SQL = f"""
WITH s AS MATERIALIZED ({STANDARDIZED_ROWS_SQL})
SELECT {TRIP_ID} AS trip_id, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
       dropoff_location_id, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, taxi_type,
       trip_type, coalesce(rate_code_id, 99) AS rate_code_id, coalesce(payment_type, 0) AS payment_type,
       CAST(date_sub('minute', pickup_datetime, dropoff_datetime) AS DOUBLE) AS trip_duration_minutes
FROM s
WHERE {VALID}"""

DIM_DATE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY d) + 1000 AS BIGINT) AS date_id, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS BIGINT) AS year, 'Q' || quarter(d) AS quarter, CAST(month(d) AS BIGINT) AS month,
       CAST(day(d) AS BIGINT) AS day, dayname(d) AS day_of_week,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_category
FROM (SELECT unnest(generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d) AS days"""

DIM_TIME_SQL = """
SELECT CAST(h + 2001 AS BIGINT) AS time_id, lpad(CAST(h AS VARCHAR), 2, '0') || ':00:00' AS time_value,
       CAST(h AS BIGINT) AS hour,
       CASE WHEN h BETWEEN 5 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN h BETWEEN 17 AND 20 THEN 'Evening' WHEN h BETWEEN 21 AND 23 THEN 'Night' ELSE 'Midnight' END
       AS time_of_day_category
FROM range(24) AS t(h)"""

FACT_TRIPS_SQL = f"""
SELECT s.trip_id, s.vendor_id, s.taxi_type AS taxi_type_id, s.passenger_count, s.trip_distance,
       s.trip_duration_minutes, s.tip_amount, s.fare_amount, s.total_amount, s.payment_type AS payment_id,
       s.rate_code_id, pd.date_id AS pickup_date_id, pt.time_id AS pickup_time_id, dd.date_id AS dropoff_date_id,
       dt.time_id AS dropoff_time_id, s.pickup_location_id, s.dropoff_location_id,
       CAST(s.pickup_datetime AS DATE) AS pickup_date
FROM ({SILVER_TRIPS_SQL}) AS s
LEFT JOIN ({DIM_DATE_SQL}) AS pd ON pd.full_date = CAST(s.pickup_datetime AS DATE)
LEFT JOIN ({DIM_DATE_SQL}) AS dd ON dd.full_date = CAST(s.dropoff_datetime AS DATE)
LEFT JOIN ({DIM_TIME_SQL}) AS pt ON pt.hour = hour(s.pickup_datetime)
LEFT JOIN ({DIM_TIME_SQL}) AS dt ON dt.hour = hour(s.dropoff_datetime)"""


def tip_bin_sql(tip: str) -> str:
    return (f"CASE WHEN {tip} = 0 THEN 'no tip' WHEN {tip} BETWEEN 0.01 AND 2 THEN 'low' "
            f"WHEN {tip} BETWEEN 2.01 AND 5 THEN 'standard' ELSE 'generous' END")


def tip_ratio_sql(tip: str, fare: str) -> str:
    return (f"CASE WHEN {fare} > 0 AND NOT isnan({fare}) AND {tip} IS NOT NULL "
            f"THEN round({tip} / {fare}, 2) + 0.0 END")


TRIP_METRICS_SQL = f"""
SELECT trip_id,
       CASE WHEN trip_duration_minutes < 10 THEN 'short' WHEN trip_duration_minutes BETWEEN 10 AND 30 THEN 'medium'
            ELSE 'long' END AS trip_duration_bin,
       CASE WHEN trip_distance < 2 THEN '0-2 miles' WHEN trip_distance BETWEEN 2 AND 5 THEN '2-5 miles'
            ELSE '5+ miles' END AS distance_bin,
       CASE WHEN fare_amount < 10 THEN 'low' WHEN fare_amount BETWEEN 10 AND 30 THEN 'medium'
            ELSE 'high' END AS fare_amount_bin,
       {tip_bin_sql('tip_amount')} AS tip_amount_bin,
       {tip_ratio_sql('tip_amount', 'fare_amount')} AS tip_percentage
FROM ({FACT_TRIPS_SQL}) AS f"""


def payment_label_sql(code: str) -> str:
    return (f"CASE coalesce({code}, 0) WHEN 0 THEN 'Unknown' WHEN 5 THEN 'Unknown' WHEN 1 THEN 'Credit card' "
            f"WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided trip' "
            f"ELSE 'Other' END")


def rate_label_sql(code: str) -> str:
    return (f"CASE coalesce({code}, 0) WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' "
            f"WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' "
            f"WHEN 6 THEN 'Group ride' ELSE 'Other' END")


DIM_PAYMENTS_SQL = f"""
SELECT payment_id, {payment_label_sql('payment_id')} AS payment_method
FROM (SELECT DISTINCT CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_id FROM ({SILVER_TRIPS_SQL}) AS s) AS c"""

DIM_RATE_TYPES_SQL = f"""
SELECT rate_id, {rate_label_sql('rate_id')} AS rate_type
FROM (SELECT DISTINCT CAST(coalesce(rate_code_id, 0) AS BIGINT) AS rate_id FROM ({SILVER_TRIPS_SQL}) AS s) AS c"""

DIM_LOCATIONS_SQL = """
SELECT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM zone_lookup"""
