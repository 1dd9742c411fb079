"""Reading a landing zone of monthly trip files with differing layouts.

Raw files disagree on column names and types (a code stored as int in one
file, double or text in another), so no single read schema fits them all and
schema merging fails on the type conflicts. The reader therefore:

1. lists the files with Spark's parallel file listing (no file content read);
2. examines every new file on the executors, giving its exact schema, row
   count, or the error that makes it unreadable, and keeps that for later loads;
3. brings the paths to the driver, where Spark's file reader needs them anyway,
   with a short id of each file's schema, and groups the files by it;
4. scans each group natively under its own schema (vectorized reader,
   column pruning) and conforms it; the groups are then unioned.

Unlabelled and unreadable files are logged and skipped; the rest load.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import paths as fp
from tripmart.operators import standardize as st
from tripmart.workspace import filesystem_of, path_exists

log = logging.getLogger("tripmart.sources")

PATH_COL = "_landing_path"
LABEL_COLS = ("_taxi_type", "_year", "_month")


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every visible file under ``root``: uri, path relative to root, size and time.

    Spark's file listing runs in parallel on the cluster for large trees and
    skips hidden names (leading '_' or '.'), such as uploads still under a
    temporary name. The file content is never read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    return files.select(
        F.col("path").alias("uri"),
        fp.relative_path(F.col("path"), root).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def arrow_type_ddl(t: pa.DataType) -> str:
    """The Spark type that reads a Parquet column of this Arrow type."""
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_int8(t) or pa.types.is_int16(t) or pa.types.is_int32(t) or pa.types.is_uint8(t) or \
            pa.types.is_uint16(t):
        return "int"
    if pa.types.is_integer(t):
        return "bigint"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_floating(t):
        return "double"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    if pa.types.is_date(t):
        return "date"
    if pa.types.is_timestamp(t):
        if t.unit == "ns":
            return "bigint"
        return "timestamp" if t.tz else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    return "string"


def _damaged_columns(file: pq.ParquetFile, row_group: int) -> list[str]:
    """The columns of a row group that don't decode; none in a sound one."""
    def decodes(columns: list[str] | None) -> bool:
        try:
            for _ in file.iter_batches(row_groups=[row_group], columns=columns):
                pass
            return True
        except Exception:  # Arrow has many errors for damaged pages
            return False

    if decodes(None):
        return []
    names = file.schema_arrow.names
    return [n for n in names if not decodes([n])] or names


def examine_file(source: Any) -> dict:
    """What is in a Parquet file, and what of it doesn't decode; ``source`` is anything that Arrow can open.

    A sound footer doesn't prove that the pages are, so every page is decoded.
    """
    facts = dict.fromkeys(FACTS)
    try:
        file = pq.ParquetFile(source)
        schema = file.schema_arrow
    except Exception as exc:  # a cut file, another kind of file, an unreadable footer
        return facts | {"error": f"{type(exc).__name__}: {exc}", "damage": "file"}
    fields = json.dumps([(f.name, arrow_type_ddl(f.type)) for f in schema])
    facts |= {"layout": ",".join(schema.names), "n_columns": len(schema.names), "row_count": file.metadata.num_rows,
              "schema_json": fields, "schema_id": hashlib.md5(fields.encode()).hexdigest()}
    damaged = [_damaged_columns(file, i) for i in range(file.metadata.num_row_groups)]
    if any(damaged):
        lost = {c for columns in damaged for c in columns}
        return facts | {"error": f"columns that don't decode: {sorted(lost)}", "damage": "pages",
                        "sound_rows": sum(file.metadata.row_group(i).num_rows for i, columns in enumerate(damaged) if not columns),
                        "damaged_columns": [n for n in schema.names if n in lost]}
    if len({n.lower() for n in schema.names}) < len(schema.names):
        # Spark resolves Parquet columns ignoring letter case, so it cannot read such a file.
        return facts | {"error": f"columns differ only by letter case: {schema.names}"}
    return facts


FACTS = {"layout": pa.string(), "n_columns": pa.int64(), "row_count": pa.int64(), "schema_json": pa.string(), "schema_id": pa.string(),
         "error": pa.string(), "damage": pa.string(), "sound_rows": pa.int64(), "damaged_columns": pa.list_(pa.string())}
FACTS_DDL = ("layout string, n_columns bigint, row_count bigint, schema_json string, schema_id string, error string, "
             "damage string, sound_rows bigint, damaged_columns array<string>")


def with_facts(files: DataFrame, column: str, opened: Callable[[Any], AbstractContextManager], kept: list[str]) -> DataFrame:
    """Examine each file on the executors: the ``kept`` columns, then what :func:`examine_file` finds.

    ``opened`` opens the value of ``column``. Files are dealt over many tasks, as each is decoded in full.
    """
    dealt = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = []
            for value in batch.column(column):
                try:
                    with opened(value.as_py()) as source:
                        facts.append(examine_file(source))
                except OSError as exc:
                    facts.append(dict.fromkeys(FACTS) | {"error": repr(exc), "damage": "file"})
            columns = [pa.array([f[name] for f in facts], kind) for name, kind in FACTS.items()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=[*kept, *FACTS])

    ddl = ", ".join(f"{c} {files.schema[c].dataType.simpleString()}" for c in kept)
    return dealt.mapInArrow(run, f"{ddl}, {FACTS_DDL}")


def _opened(uri: str) -> AbstractContextManager:
    filesystem, path = filesystem_of(uri)
    return filesystem.open_input_file(path)


def read_footers(files: DataFrame) -> DataFrame:
    """``files`` (``uri``, ``path`` and more) with the layout, row count and exact schema of each, or its error.

    A file with a damaged page is unreadable as a whole, so a load skips and reports it instead of losing some of its rows.
    """
    return with_facts(files, "uri", _opened, files.columns)


def checked_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with what :func:`read_footers` tells of it.

    What was found is kept beside the files, in the hidden table ``_checked_files``, by path, size and time. So each file is
    decoded once, not before every load, and again only after it was replaced.
    """
    known, key = f"{root.rstrip('/')}/_checked_files", ["path", "size_bytes", "modified_at"]
    listed = list_landing(spark, root)
    ddl = f"uri string, path string, size_bytes bigint, modified_at timestamp, {FACTS_DDL}"
    unchecked = listed
    if path_exists(spark, known):
        unchecked = listed.join(spark.read.schema(ddl).parquet(known).select(*key), key, "left_anti")
    if not unchecked.isEmpty():
        read_footers(unchecked.select("uri", *key)).write.mode("append").parquet(known)
    if not path_exists(spark, known):
        return spark.createDataFrame([], ddl)
    # Two loads that start together may both add a file.
    return listed.select(*key).join(spark.read.schema(ddl).parquet(known).dropDuplicates(key), key)


def file_digests(files: DataFrame) -> DataFrame:
    """``path``, ``size_bytes`` and ``sha256`` (lower-case hex) of every file in ``files`` (uri, path, size_bytes)."""
    def digest(uri: str) -> str:
        filesystem, path = filesystem_of(uri)
        found = hashlib.sha256()
        with filesystem.open_input_stream(path) as handle:
            while chunk := handle.read(1 << 20):
                found.update(chunk)
        return found.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("size_bytes"), pa.array(map(digest, batch.column("uri").to_pylist()), pa.string())],
                names=["path", "size_bytes", "sha256"])

    return files.select("uri", "path", "size_bytes").mapInArrow(run, "path string, size_bytes bigint, sha256 string")


def with_labels(df: DataFrame, path_col: str = "path") -> DataFrame:
    t, y, m = fp.path_label(F.col(path_col))
    return df.select("*", t.alias("taxi_type"), y.alias("year"), m.alias("month"))


def with_file_labels(rows: DataFrame, path_col: str = st.SOURCE_FILE) -> DataFrame:
    """Rows of any number of files, each with the label of its file, found once a file and looked up by the rows."""
    labelled = with_labels(rows.select(path_col).distinct(), path_col).toDF(path_col, *LABEL_COLS)
    # Plain rows, for the same reason as in labelled_addresses.
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(labelled.collect(), labelled.schema)), path_col)


@dataclass(frozen=True)
class LandedFile:
    uri: str
    path: str
    schema_id: str | None
    schema_json: str | None
    row_count: int | None
    error: str | None
    taxi_type: str | None
    year: int | None
    month: int | None

    @property
    def labelled(self) -> bool:
        return self.taxi_type is not None

    @property
    def readable(self) -> bool:
        return self.error is None


def _on_driver(facts: DataFrame) -> list[LandedFile]:
    """The paths that Spark's file reader needs to plan the scans, and each distinct schema once."""
    schemas = {r["schema_id"]: r["schema_json"] for r in facts.where("schema_id is not null").groupBy("schema_id").agg(
        F.first("schema_json").alias("schema_json")).collect()}
    rows = with_labels(facts).select("uri", "path", "schema_id", "row_count", "error", "taxi_type", "year", "month").collect()
    return [LandedFile(schema_json=schemas.get(r["schema_id"]), **r.asDict()) for r in rows]


def landed_files(spark: SparkSession, root: str) -> list[LandedFile]:
    """What the driver needs to know of every file under ``root``."""
    return _on_driver(checked_files(spark, root))


_SPARK_TYPES = {
    "boolean": T.BooleanType(), "int": T.IntegerType(), "bigint": T.LongType(), "float": T.FloatType(),
    "double": T.DoubleType(), "string": T.StringType(), "binary": T.BinaryType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(ddl: str) -> T.DataType:
    if ddl.startswith("decimal("):
        precision, scale = ddl[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SPARK_TYPES[ddl]


def schema_from_json(schema_json: str) -> T.StructType:
    fields = json.loads(schema_json)
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in fields])


def loadable(files: list[LandedFile]) -> list[LandedFile]:
    """Labelled, readable files; the others are logged and skipped."""
    keep = []
    for f in files:
        if not f.labelled:
            log.warning("skipping unlabelled file %s", f.path)
        elif not f.readable:
            log.warning("skipping unreadable file %s: %s", f.path, f.error)
        else:
            keep.append(f)
    return keep


def schema_groups(files: list[LandedFile]) -> dict[str, list[LandedFile]]:
    groups: dict[str, list[LandedFile]] = defaultdict(list)
    for f in files:
        groups[f.schema_id].append(f)
    return dict(groups)


def labelled_addresses(spark: SparkSession, root: str, files: list[LandedFile]) -> DataFrame:
    """The files' addresses as their rows tell them, each with its landing path and label. No content is read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([f.uri for f in files])
    paths = listed.select(F.col("_metadata.file_path").alias("_address")).withColumn(PATH_COL, fp.relative_path(F.col("_address"), root))
    labelled = with_labels(paths, PATH_COL).toDF("_address", PATH_COL, *LABEL_COLS)
    # Handed on as plain rows: from a query, Spark would carry conditions on a label over to each row's address, patterns and all.
    return spark.createDataFrame(labelled.collect(), labelled.schema)


def read_group(spark: SparkSession, root: str, files: list[LandedFile]) -> DataFrame:
    """Raw rows of files sharing one exact schema, with each row's landing path and label.

    These are worked out once for each file and looked up by the rows.
    """
    schema = schema_from_json(files[0].schema_json)
    raw = (spark.read.schema(schema).option("recursiveFileLookup", "true")
           .option("ignoreCorruptFiles", "false").parquet(*[f.uri for f in files]))
    rows = raw.select(*[F.col(f"`{n}`") for n in schema.fieldNames()], F.col("_metadata.file_path").alias("_address"))
    return rows.join(F.broadcast(labelled_addresses(spark, root, files)), "_address").drop("_address")


def read_raw_groups(spark: SparkSession, root: str, files: list[LandedFile]) -> list[DataFrame]:
    return [read_group(spark, root, group) for group in schema_groups(files).values()]


def flagged_from_files(spark: SparkSession, root: str, files: list[LandedFile]) -> DataFrame | None:
    """Standardized rows of the given files with their reject flags; None when no file."""
    groups = [st.standardize_with_rejects(g, PATH_COL, label=LABEL_COLS) for g in read_raw_groups(spark, root, files)]
    if not groups:
        return None
    return reduce(DataFrame.unionByName, groups)


def rejected_from_files(spark: SparkSession, root: str, files: list[LandedFile]) -> DataFrame | None:
    """Rejected rows of the given files, found by a scan that only reads row groups holding infinities."""
    parts = []
    for raw in read_raw_groups(spark, root, files):
        candidates = st.may_hold_infinity(raw, PATH_COL)
        if candidates is not None:
            parts.append(st.rejected_rows(st.standardize_with_rejects(raw.where(candidates), PATH_COL, label=LABEL_COLS)))
    return reduce(DataFrame.unionByName, parts) if parts else None


def empty_flagged(spark: SparkSession) -> DataFrame:
    from tripmart import schemas

    fields = list(schemas.STANDARDIZED.fields) + [
        T.StructField(st.SOURCE_FILE, T.StringType(), True), T.StructField(st.REJECT_COLUMN, T.StringType(), True)]
    return spark.createDataFrame([], T.StructType(fields))


def row_counts_by_file(spark: SparkSession, root: str, files: list[LandedFile]) -> DataFrame:
    """Rows actually read per file, scanning each schema group under its own schema."""
    counted = [g.groupBy(F.col(PATH_COL).alias("path")).agg(F.count(F.lit(1)).alias("rows_read"))
               for g in read_raw_groups(spark, root, files)]
    if not counted:
        return spark.createDataFrame([], "path string, rows_read bigint")
    return reduce(DataFrame.unionByName, counted)


def landed_files_of(files: DataFrame) -> list[LandedFile]:
    """As :func:`landed_files`, for a few files that are already listed (``uri``, ``path``) and new."""
    facts = read_footers(files).persist()
    try:
        return _on_driver(facts)
    finally:
        facts.unpersist()
