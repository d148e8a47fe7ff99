"""Helpers for building small test DataFrames and comparing results."""

import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.session import with_settings

START = datetime(2024, 1, 1, tzinfo=UTC)

SNAPSHOT_SCHEMA = (
    "seq long, symbol string, system_time timestamp, midpoint double, spread double, "
    "bids_distance_0 double, asks_distance_0 double, bids_notional_0 double, asks_notional_0 double"
)
BAR_SCHEMA = (
    "symbol string, system_time timestamp, mid_price double, spread double, imbalance double, "
    "z_score double"
)


class SimulatedCrash(Exception):
    """Raised by tests to simulate a job crash."""


def data_dir(scale_factor: str) -> str:
    """Return the shared dataset directory for a scale factor, such as "sf0.01"."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def at(minutes: float = 0, seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def make_snapshot(
    seq, timestamp, midpoint, notionals=(30, 10), distances=(-0.01, 0.01), symbol="A"
) -> tuple:
    """Build a row matching `SNAPSHOT_SCHEMA`, with a valid order book by default."""
    values = (midpoint, 0.5, *distances, *notionals)
    return (
        seq,
        symbol,
        timestamp,
        *(None if value is None else float(value) for value in values),
    )


def snapshots(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `make_snapshot` rows."""
    return spark.createDataFrame(list(rows), SNAPSHOT_SCHEMA)


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by `sort_cols`."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def collect_column(df: DataFrame, column: str, *sort_cols: str) -> list:
    """Collect a column's values, sorted by `sort_cols` (default: `symbol`, `system_time`)."""
    return [
        row[column]
        for row in collect_records(df, *(sort_cols or ("symbol", "system_time")))
    ]


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE coalescing disabled."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with with_settings(df.sparkSession, no_coalesce_conf):
        row_counts = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(row_counts) / sum(row_counts)


def macro_recall(pdf: pd.DataFrame) -> float:
    """Return the unweighted mean of per-class recall."""
    return (pdf.prediction == pdf.target).groupby(pdf.target).mean().mean()


def run_duckdb_sql(query: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `input_dir`."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    timestamp_type = pa.timestamp("us", "UTC")
    columns = [
        c.cast(timestamp_type) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    table = pa.table(columns, table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
