"""Conform raw trip rows of any layout onto the 17-column standardized table.

A raw layout is a DataFrame whose columns are the raw file columns plus one
column holding the file path. Column names are renamed by an exact,
case-sensitive alias list; when two raw columns land on one name the later
one wins, even when it is null. Values are converted by the tolerant rules of
:mod:`tripmart.functions.parsing`. A row whose integer column holds an
infinity cannot be converted; it is kept aside with the name of that column so
it can be quarantined instead of silently lost.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.functions import parsing
from tripmart.functions.paths import is_labelled, label_from_matches, label_matches

REJECT_COLUMN = "reject_column"
SOURCE_FILE = "source_file"


def resolve_aliases(
    field_names: list[str],
    aliases: Mapping[str, str] = schemas.COLUMN_ALIASES,
    targets: tuple[str, ...] = tuple(f.name for f in schemas.STANDARDIZED.fields),
    skip: tuple[str, ...] = (),
) -> dict[str, int]:
    """Map each target column to the position of the raw column that feeds it.

    Names compare exactly, letter case counting; the last raw column mapping
    to a target wins.
    """
    chosen: dict[str, int] = {}
    for pos, name in enumerate(field_names):
        if name in skip:
            continue
        target = aliases.get(name, name)
        if target in targets and target not in schemas.PATH_LABEL_COLUMNS:
            chosen[target] = pos
    return chosen


def _convert(col: Column, source: T.DataType, target: T.DataType) -> tuple[Column, Column | None]:
    if isinstance(target, T.LongType):
        value, infinite = parsing.integer_parts(col, source)
        return value, infinite
    if isinstance(target, T.DoubleType):
        return parsing.as_double(col, source), None
    if isinstance(target, T.TimestampNTZType):
        return parsing.as_timestamp(col, source), None
    return parsing.as_string(col, source), None


def standardize_with_rejects(
    raw: DataFrame,
    path_col: str = SOURCE_FILE,
    aliases: Mapping[str, str] = schemas.COLUMN_ALIASES,
    label: tuple[str, str, str] | None = None,
) -> DataFrame:
    """Standardize every labelled raw row, flagging rows that must be rejected.

    Returns the 17 standardized columns, ``source_file`` (the path) and
    ``reject_column``: null for a good row, else the first integer column, in
    the standard order, that held an infinity. Rows of unlabelled paths are
    dropped. ``label`` names the raw columns that hold (taxi_type, year, month), for
    callers that know them already; else they are read from each row's path.
    """
    fields = raw.schema.fields
    names = [f.name for f in fields]
    path_pos = names.index(path_col)
    # Positional names keep raw columns that differ only by letter case apart.
    positional = raw.toDF(*[f"_c{i}" for i in range(len(fields))])
    chosen = resolve_aliases(names, aliases, skip=(path_col,))
    path = F.col(f"_c{path_pos}")
    if label is None:
        # The labels are sliced from the matches. A test of the sliced label would be moved below them and search again.
        hive, name = label_matches(path)
        positional = positional.where(is_labelled(path)).select("*", hive.alias("_hive_match"), name.alias("_name_match"))
        taxi_type, year, month = label_from_matches(F.col("_hive_match"), F.col("_name_match"))
    else:
        taxi_type, year, month = (F.col(f"_c{names.index(c)}") for c in label)
        positional = positional.where(taxi_type.isNotNull())
    labels = {"taxi_type": taxi_type, "year": year, "month": month}

    out: list[Column] = []
    infinite_flags: list[tuple[str, Column]] = []
    for field in schemas.STANDARDIZED.fields:
        if field.name in labels:
            out.append(labels[field.name].cast(field.dataType).alias(field.name))
            continue
        pos = chosen.get(field.name)
        if pos is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value, infinite = _convert(F.col(f"_c{pos}"), fields[pos].dataType, field.dataType)
        out.append(value.alias(field.name))
        if infinite is not None:
            infinite_flags.append((field.name, infinite))

    order = {name: i for i, name in enumerate(schemas.INTEGER_COLUMNS)}
    infinite_flags.sort(key=lambda item: order.get(item[0], len(order)))
    reject = F.lit(None).cast("string")
    for name, flag in reversed(infinite_flags):
        reject = F.when(flag, F.lit(name)).otherwise(reject)

    return positional.select(*out, path.alias(SOURCE_FILE), reject.alias(REJECT_COLUMN))


def may_hold_infinity(raw: DataFrame, path_col: str = SOURCE_FILE,
                      aliases: Mapping[str, str] = schemas.COLUMN_ALIASES) -> Column | None:
    """A filter on the raw columns keeping every row that could be rejected, or None if none can be.

    On double columns it is an equality test against the two infinities, which
    the Parquet reader answers from row-group statistics, so a scan for the
    rare rejected rows skips almost all of the data.
    """
    fields = raw.schema.fields
    chosen = resolve_aliases([f.name for f in fields], aliases, skip=(path_col,))
    tests = []
    for target in schemas.INTEGER_COLUMNS:
        pos = chosen.get(target)
        if pos is None:
            continue
        col = F.col(f"`{fields[pos].name}`")
        source = fields[pos].dataType
        if isinstance(source, (T.DoubleType, T.FloatType)):
            tests.append(col.isin(float("inf"), float("-inf")))
        elif isinstance(source, T.StringType):
            tests.append(parsing.is_infinite(parsing.number_from_text(col)))
    if not tests:
        return None
    cond = tests[0]
    for t in tests[1:]:
        cond = cond | t
    # Left bare (no null guard) so the scan can take it as a source filter.
    return cond


def kept_rows(flagged: DataFrame) -> DataFrame:
    """Standardized rows that converted cleanly, with their source file."""
    return flagged.where(F.col(REJECT_COLUMN).isNull()).drop(REJECT_COLUMN)


def rejected_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col(REJECT_COLUMN).isNotNull())


def standard_columns(df: DataFrame) -> DataFrame:
    return df.select(*[f.name for f in schemas.STANDARDIZED.fields])


def standardize(raw: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """The 17 standardized columns of every labelled, convertible raw row."""
    return standard_columns(kept_rows(standardize_with_rejects(raw, path_col)))
