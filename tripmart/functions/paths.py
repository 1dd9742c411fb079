"""Path expressions: labels carried by landing paths and glob matching.

Paths are compared as plain text. Labels are found by searching the path, so a
file is labelled by its service folders first and by a trip-data file name
second; a path matching neither is unlabelled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart import schemas


def _group(path: Column, pattern: str, idx: int) -> Column:
    return F.nullif(F.regexp_extract(path, pattern, idx), F.lit(""))


def hive_label(path: Column, pattern: str = schemas.HIVE_LABEL_PATTERN) -> tuple[Column, Column, Column]:
    """(taxi_type, year, month) from service folders, or nulls when absent."""
    hit = path.rlike(pattern)
    return (
        F.when(hit, _group(path, pattern, 1)),
        F.when(hit, _group(path, pattern, 2).cast("long")),
        F.when(hit, _group(path, pattern, 3).cast("long")),
    )


def filename_label(path: Column, pattern: str = schemas.FILENAME_LABEL_PATTERN) -> tuple[Column, Column, Column]:
    """(taxi_type, year, month) from a trip-data file name anywhere in the path."""
    hit = path.rlike(pattern)
    return (
        F.when(hit, _group(path, pattern, 1)),
        F.when(hit, _group(path, pattern, 2).cast("long")),
        F.when(hit, _group(path, pattern, 3).cast("long")),
    )


def path_label(path: Column) -> tuple[Column, Column, Column]:
    """Service folders win; the file name is only consulted when they are missing."""
    hive_hit = path.rlike(schemas.HIVE_LABEL_PATTERN)
    h = hive_label(path)
    f = filename_label(path)
    return tuple(F.when(hive_hit, a).otherwise(b) for a, b in zip(h, f))


def is_labelled(path: Column) -> Column:
    """Whether service folders or a trip-data file name label the path."""
    return path.rlike(schemas.HIVE_LABEL_PATTERN) | path.rlike(schemas.FILENAME_LABEL_PATTERN)


def label_matches(path: Column) -> tuple[Column, Column]:
    """The text matched by the folder pattern ('' when none), else by the file-name pattern, which is searched only then."""
    hive = F.regexp_extract(path, schemas.HIVE_LABEL_PATTERN, 0)
    return hive, F.when(hive == "", F.regexp_extract(path, schemas.FILENAME_LABEL_PATTERN, 0)).otherwise("")


def label_from_matches(hive: Column, name: Column) -> tuple[Column, Column, Column]:
    """(taxi_type, year, month) from the two matched texts of :func:`label_matches`.

    A folder match reads ``taxi_type=T/year=Y/month=M``; a file-name match ends
    in ``_tripdata_YYYY-MM`` (17 characters), the service being everything
    before. Plain string slicing keeps the per-row work to the two searches.
    """
    n = F.length(name)
    hive_hit = hive != ""
    name_hit = name != ""
    taxi = (F.when(hive_hit, F.substring_index(F.substring_index(hive, "/", 1), "=", -1))
            .when(name_hit, F.substring(name, F.lit(1), n - 17)))
    year = (F.when(hive_hit, F.substring_index(F.substring_index(hive, "/", 2), "=", -1))
            .when(name_hit, F.substring(name, n - 6, F.lit(4))))
    month = (F.when(hive_hit, F.substring_index(hive, "=", -1))
             .when(name_hit, F.substring(name, n - 1, F.lit(2))))
    return taxi, year.cast("long"), month.cast("long")


def glob_regex(pattern: str) -> str:
    """Anchored regex for a glob where ``*`` is any text without '/'."""
    return "^" + "[^/]*".join(re.escape(part) for part in pattern.split("*")) + "$"


def matches_glob(path: Column, pattern: str) -> Column:
    return path.rlike(glob_regex(pattern))


def directory_prefixes(path: Column) -> Column:
    """Every folder prefix of a path, each ending in '/': a/b/c.parquet gives a/, a/b/."""
    parts = F.split(path, "/")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/")),
    )
    return F.when(F.size(parts) > 1, prefixes).otherwise(F.array().cast("array<string>"))


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def relative_path(uri: Column, root: str) -> Column:
    """Decode a file URI reported by Spark and strip the landing root from it."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    no_scheme = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    return F.when(no_scheme.startswith(root_path), F.substring(no_scheme, len(root_path) + 1, 1 << 30)).otherwise(
        no_scheme
    )
