"""Load raw snapshots and feature bars from files, regardless of which tool wrote them."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.functions.numeric import exact_col, floor_div, nullify_non_finite
from depthline.functions.text import parse_timestamp
from depthline.operators.checks import require_columns
from depthline.schema import BAR_COLUMNS, REQUIRED_COLUMNS, SEQ, SYMBOL, TIME
from depthline.sources import storage
from depthline.sources.captures import (
    REJECTED_FILE_SCHEMA,
    Captures,
    derive_seq,
    find_empty_files,
    parse_capture_name,
    percent_decode,
    get_required_columns,
)
from depthline.sources.tables import create_empty_df, read_parquet

log = logging.getLogger(__name__)

FORMATS = {".csv": "csv", ".parquet": "parquet"}


@dataclass(frozen=True)
class LoadResult:
    """Raw snapshots, plus the rejected files and their rejection reasons."""

    snapshots: DataFrame
    refused: DataFrame


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect the format from the path's case-sensitive suffix. Directories default to CSV."""
    suffix = PurePosixPath(path).suffix
    if suffix not in FORMATS and not storage.is_folder(spark, path):
        if not suffix and not storage.exists(spark, path):
            raise FileNotFoundError(f"No snapshots at {path}")
        raise ValueError(
            f"Cannot read {path}: the suffix must be one of {', '.join(FORMATS)}"
        )
    return FORMATS.get(suffix, "csv")


def load_snapshots(
    spark: SparkSession,
    path: str,
    source_format: str | None = None,
    timestamp_column: str = TIME,
    extra_types: Mapping[str, str] | None = None,
    symbol_column: str = "",
) -> LoadResult:
    """Read snapshots from a file, directory or glob, inferring the format from the suffix by default.

    The result has `symbol`, `seq`, the required columns and any extra input columns.
    """
    source_format = source_format or detect_format(spark, path)
    if source_format not in FORMATS.values():
        raise ValueError(f"Unknown format {source_format!r}")
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No snapshots at {path}")
    if source_format == "parquet":
        snapshots_df = _read_parquet_snapshots(spark, path, timestamp_column)
        return LoadResult(snapshots_df, create_empty_df(spark, REJECTED_FILE_SCHEMA))
    captures = Captures.scan(spark, [path], timestamp_column)
    rejected_df = captures.refused().union(
        find_empty_files(spark, path, captures.files.n_rows)
    )
    is_single_file = captures.files.n_rows == 1 and not storage.is_folder(spark, path)
    _report_rejected_files(rejected_df, strict=is_single_file)
    snapshots_df = captures.snapshots(extra_types, symbol_column)
    return LoadResult(snapshots_df.drop("path", "file_id", "row_index"), rejected_df)


def load_many(
    spark: SparkSession, paths: Sequence[str], timestamp_column: str = TIME
) -> LoadResult:
    """Read CSV and Parquet inputs and union them by column name.

    `source_format` records each row's input format. Inputs with an unsupported suffix are reported
    as rejected files, and the remaining inputs are still loaded.
    """
    snapshot_dfs, rejected_dfs = [], []
    for path in paths:
        try:
            source_format = detect_format(spark, path)
        except ValueError as error:
            log.warning("Skipped: %s", error)
            rejected_row = (str(path), None, None, "unsupported_format", None)
            rejected_dfs.append(
                spark.createDataFrame([rejected_row], REJECTED_FILE_SCHEMA)
            )
            continue
        result = load_snapshots(spark, path, source_format, timestamp_column)
        df = nullify_non_finite(result.snapshots).withColumn(
            "source_format", F.lit(source_format)
        )
        if not dict(df.dtypes)[SEQ].startswith("struct"):
            df = df.withColumn(SEQ, derive_seq(F.lit(None), F.lit(None), F.col(SEQ)))
        snapshot_dfs.append(df)
        rejected_dfs.append(result.refused)
    if not snapshot_dfs:
        raise ValueError("None of the inputs has a supported format")
    snapshots_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), snapshot_dfs
    )
    return LoadResult(snapshots_df, reduce(lambda a, b: a.unionByName(b), rejected_dfs))


def load_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table, deriving `symbol` from the path if the column is missing."""
    bars_df = require_columns(read_parquet(spark, path), (TIME, *BAR_COLUMNS))
    return _with_symbol(bars_df, path).withColumn(
        TIME, _to_utc_timestamp(bars_df, TIME)
    )


def _read_parquet_snapshots(
    spark: SparkSession, path: str, timestamp_column: str
) -> DataFrame:
    raw_df = spark.read.parquet(str(path), mergeSchema=True)
    require_columns(raw_df, get_required_columns(timestamp_column))
    typed_columns = {name: F.col(name).try_cast("double") for name in REQUIRED_COLUMNS}
    typed_columns[TIME] = _to_utc_timestamp(raw_df, timestamp_column)
    if SEQ not in raw_df.columns:
        file_path = percent_decode(F.col("_metadata.file_path"))
        row_index = F.col("_metadata.row_index")
        typed_columns[SEQ] = derive_seq(
            parse_capture_name(file_path)["file_id"], file_path, row_index
        )
    return (
        _with_symbol(raw_df, path)
        .withColumns(typed_columns)
        .drop(*({timestamp_column} - {TIME}))
    )


def _with_symbol(df: DataFrame, path: str) -> DataFrame:
    """Add `symbol` if missing, parsed from each file name for a glob and from `path` otherwise."""
    if SYMBOL in df.columns:
        return df
    is_glob = re.search(r"[*?\[{]", str(path))
    file_path = percent_decode(F.col("_metadata.file_path"))
    source_path = file_path if is_glob else F.lit(str(path).rstrip("/"))
    return df.withColumn(SYMBOL, parse_capture_name(source_path)[SYMBOL])


def _to_utc_timestamp(df: DataFrame, name: str) -> Column:
    """Convert a column to a timestamp, treating naive times as UTC and bigints as epoch nanoseconds."""
    column = exact_col(name)
    dtype = dict(df.dtypes)[name]
    if dtype == "timestamp":
        return column
    if dtype == "bigint":
        return F.timestamp_micros(floor_div(column, 1000))
    return parse_timestamp(column.cast("string"))


def _report_rejected_files(rejected_df: DataFrame, strict: bool) -> None:
    """Log one warning per rejection reason. If `strict`, raise `ValueError` on missing columns."""
    reasons_df = rejected_df.groupBy("status", "missing_columns").agg(
        F.count("*"), F.min("path")
    )
    for status, missing_columns, n_files, example_path in reasons_df.collect():
        reason = (
            f"{status} ({missing_columns})" if status == "missing_columns" else status
        )
        if strict and status == "missing_columns":
            raise ValueError(
                f"{example_path} lacks required columns: {missing_columns}"
            )
        log.warning(
            "Skipped %d file(s) as %s, such as %s", n_files, reason, example_path
        )
