"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so executors on every host see the same files. Only a local session without
that setting gets a fresh private folder, which is then registered as its
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from urllib.parse import unquote, urlparse

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def dataset_root(spark: SparkSession, source: str, purpose: str) -> str:
    """A folder for the tables one job derives from one input folder."""
    digest = hashlib.sha1(os.path.abspath(source).encode() if "://" not in source else source.encode()).hexdigest()[:10]
    return f"{scratch_root(spark)}/{purpose}-{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop filesystem."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder holds, in order; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    return sorted(status.getPath().getName() for status in listed)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, by the cluster's default filesystem where it names none."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def filesystem_of(uri: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow filesystem that holds a file or folder, and its path there."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(parsed.path) if parsed.scheme else uri
    return pafs.FileSystem.from_uri(uri)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the input tables, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
