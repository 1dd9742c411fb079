"""DuckDB statements of the ingest and landing-listing jobs.

They run over views named like the input tables (ingest_requests,
landed_objects, remote_files) and test the Spark jobs of
:mod:`tripmart.plans.ingest`. Landing checks are written the direct way here
(a prefix test against every listed path), which the Spark jobs replace with
an equi-join on folder prefixes.
"""

from __future__ import annotations

BASE = "https://trips.example.org/trip-data/"

_ITEMS = f"""
WITH req AS (
  SELECT request_id, received_at,
         CASE WHEN body IS NULL OR NOT json_valid(body) THEN '{{}}'
              WHEN json_type(body) = 'NULL' THEN '{{}}' ELSE body END AS b
  FROM ingest_requests),
obj AS (
  SELECT request_id, received_at, b,
         list_distinct(list_filter(TRY_CAST(json_extract(b, '$.years') AS BIGINT[]), lambda x: x IS NOT NULL)) AS ys,
         list_distinct(list_filter(TRY_CAST(json_extract(b, '$.taxi_types') AS VARCHAR[]), lambda x: x IS NOT NULL))
           AS ts,
         list_distinct(list_filter(TRY_CAST(json_extract(b, '$.months') AS BIGINT[]), lambda x: x IS NOT NULL)) AS ms,
         coalesce(TRY_CAST(json_extract(b, '$.force_reprocess') AS BOOLEAN), false) AS force_reprocess
  FROM req WHERE json_type(b) = 'OBJECT'),
filled AS (
  SELECT request_id, received_at, force_reprocess,
         CASE WHEN len(coalesce(ts, [])) = 0 THEN ['yellow', 'green'] ELSE ts END AS ts,
         CASE WHEN len(coalesce(ys, [])) = 0 THEN [year(received_at) - 1, year(received_at)]::BIGINT[] ELSE ys END
           AS ys,
         CASE WHEN len(coalesce(ms, [])) = 0 THEN range(1, 13)::BIGINT[] ELSE ms END AS ms
  FROM obj),
items AS (
  SELECT request_id, received_at, force_reprocess, t AS taxi_type, CAST(y AS BIGINT) AS year, CAST(m AS BIGINT) AS month
  FROM filled, unnest(ts) AS u1(t), unnest(ys) AS u2(y), unnest(ms) AS u3(m)
  WHERE NOT (y = year(received_at) AND m > month(received_at))),
located AS (
  SELECT *, CASE WHEN length(CAST(month AS VARCHAR)) >= 2 THEN CAST(month AS VARCHAR)
                 ELSE lpad(CAST(month AS VARCHAR), 2, '0') END AS month_text FROM items),
named AS (
  SELECT *, taxi_type || '_tripdata_' || CAST(year AS VARCHAR) || '-' || month_text || '.parquet' AS file_name,
         'landing/taxi_type=' || taxi_type || '/year=' || CAST(year AS VARCHAR) || '/month=' || month_text || '/'
           AS landing_folder
  FROM located),
full_items AS (
  SELECT *, '{BASE}' || file_name AS url, landing_folder || file_name AS landing_key,
         EXISTS (SELECT 1 FROM landed_objects AS o WHERE starts_with(o.path, named.landing_folder)) AS landed
  FROM named),
answered AS (
  SELECT i.*,
         CASE WHEN r.published_at IS NOT NULL AND r.published_at <= i.received_at AND r.http_status = 200 THEN 'ok'
              WHEN r.published_at IS NULL OR r.published_at > i.received_at OR r.http_status = 404 THEN 'not_found'
              ELSE 'error' END AS status,
         CAST(CASE WHEN r.published_at IS NULL OR r.published_at > i.received_at THEN 404 ELSE r.http_status END
              AS INTEGER) AS http_status,
         CASE WHEN r.published_at IS NOT NULL AND r.published_at <= i.received_at AND r.http_status = 200
              THEN r.content_length END AS bytes
  FROM full_items AS i LEFT JOIN remote_files AS r ON r.url = i.url),
pending AS (SELECT * FROM answered WHERE NOT landed OR force_reprocess)"""

INGEST_MANIFEST_SQL = f"""{_ITEMS}
SELECT request_id, taxi_type, year, month, force_reprocess FROM items"""

SOURCE_LOCATIONS_SQL = f"""{_ITEMS}
SELECT request_id, taxi_type, year, month, month_text, file_name, url, landing_key FROM full_items"""

PENDING_PARTITIONS_SQL = f"""{_ITEMS}
SELECT request_id, taxi_type, year, month, force_reprocess AS forced FROM pending"""

FETCH_OUTCOMES_SQL = f"""{_ITEMS}
SELECT request_id, taxi_type, year, month, url, status, http_status, bytes FROM pending"""

LAND_FILES_SQL = f"""{_ITEMS}
SELECT landing_key, max(bytes) AS size_bytes,
       landing_key IN (SELECT path FROM landed_objects) AS replaced
FROM pending WHERE status = 'ok' GROUP BY landing_key"""

CHANGED_PARTITIONS_SQL = f"""{_ITEMS}
SELECT DISTINCT request_id, taxi_type, year FROM pending WHERE status = 'ok'"""

RELOAD_SCOPE_SQL = f"""{_ITEMS},
changed AS (SELECT DISTINCT request_id, taxi_type, year,
                   'landing/taxi_type=' || taxi_type || '/year=' || CAST(year AS VARCHAR) || '/month=' AS prefix
            FROM pending WHERE status = 'ok'),
candidates AS (
  SELECT c.request_id, c.taxi_type, c.year, c.prefix, o.path FROM changed AS c CROSS JOIN landed_objects AS o
  UNION ALL
  SELECT c.request_id, c.taxi_type, c.year, c.prefix, p.landing_key FROM changed AS c
  JOIN pending AS p ON p.request_id = c.request_id AND p.status = 'ok')
SELECT DISTINCT request_id, taxi_type, year, path FROM candidates
WHERE starts_with(path, prefix) AND regexp_full_match(substr(path, length(prefix) + 1), '[^/]*/[^/]*\\.parquet')"""

INCREMENTAL_INGEST_SQL = f"""{_ITEMS},
judged AS (SELECT request_id, taxi_type, year, month,
                  CASE WHEN landed AND NOT force_reprocess THEN 'skipped' ELSE status END AS status, landing_key
           FROM answered)
SELECT request_id, taxi_type, year, month, status,
       CASE WHEN status = 'ok' THEN landing_key END AS landing_key,
       bool_or(status = 'ok') OVER (PARTITION BY request_id, taxi_type, year) AS reloaded
FROM judged"""

_HIVE = r"taxi_type=(\w+)/year=(\d{4})/month=(\d{1,2})"
_NAME = r"(\w+)_tripdata_(\d{4})-(\d{2})"

LANDING_INVENTORY_SQL = r"""
WITH l AS (
  SELECT regexp_extract(path, 'taxi_type=([^/]+)/year=(\d{4})/month=(\d{1,2})/', 1) AS taxi_type,
         CAST(NULLIF(regexp_extract(path, 'taxi_type=([^/]+)/year=(\d{4})/month=(\d{1,2})/', 2), '') AS BIGINT) AS year,
         CAST(NULLIF(regexp_extract(path, 'taxi_type=([^/]+)/year=(\d{4})/month=(\d{1,2})/', 3), '') AS BIGINT) AS month,
         regexp_extract(path, '([^/]*)$', 1) AS name, size_bytes, modified_at
  FROM landed_objects WHERE regexp_matches(path, 'taxi_type=([^/]+)/year=(\d{4})/month=(\d{1,2})/'))
SELECT taxi_type, year, month, count(*) AS objects,
       count(*) FILTER (WHERE ends_with(name, '.parquet') AND NOT starts_with(name, '_')
                        AND NOT starts_with(name, '.')) AS data_files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes, max(modified_at) AS last_modified
FROM l GROUP BY taxi_type, year, month"""

MATCH_FILES_SQL = r"""
SELECT path, size_bytes FROM landed_objects
WHERE regexp_full_match(path, 'landing/taxi_type=[^/]*/year=[^/]*/month=[^/]*/[^/]*\.parquet')"""

PATH_METADATA_HIVE_SQL = f"""
SELECT path, regexp_extract(path, '{_HIVE}', 1) AS taxi_type,
       CAST(regexp_extract(path, '{_HIVE}', 2) AS BIGINT) AS year,
       CAST(regexp_extract(path, '{_HIVE}', 3) AS BIGINT) AS month
FROM landed_objects WHERE regexp_matches(path, '{_HIVE}')"""

PATH_METADATA_FILENAME_SQL = f"""
SELECT path, regexp_extract(path, '{_NAME}', 1) AS taxi_type,
       CAST(regexp_extract(path, '{_NAME}', 2) AS BIGINT) AS year,
       CAST(regexp_extract(path, '{_NAME}', 3) AS BIGINT) AS month
FROM landed_objects WHERE NOT regexp_matches(path, '{_HIVE}') AND regexp_matches(path, '{_NAME}')"""

SKIP_UNLABELLED_FILES_SQL = f"""
SELECT path, size_bytes FROM landed_objects
WHERE ends_with(path, '.parquet') AND NOT regexp_matches(path, '{_HIVE}') AND NOT regexp_matches(path, '{_NAME}')"""

SKIP_CORRUPT_FILES_SQL = """
SELECT path, size_bytes,
       CASE WHEN size_bytes = 0 THEN 'empty' WHEN head_bytes <> 'PAR1'::BLOB THEN 'bad_header'
            ELSE 'bad_footer' END AS reason
FROM landed_objects
WHERE ends_with(path, '.parquet')
  AND (size_bytes < 12 OR head_bytes <> 'PAR1'::BLOB OR tail_bytes <> 'PAR1'::BLOB)"""
