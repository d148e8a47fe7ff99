"""Skew-resistant window operations over an instrument's full history.

Partitioning a window by `symbol` alone sends the busiest instrument to a single task. Instead,
each series is split into chunks, windows run within each chunk, and state from neighbouring chunks
is joined in from a summary with one row per chunk.
"""

from collections.abc import Iterable, Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depthline.functions.clock import utc_day
from depthline.schema import DAY, SYMBOL, TIME, lag_name, lead_name

CHUNK = "_chunk"

Offsets = Mapping[str, Iterable[int]]


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of the whole partition, preserving the window's ordering."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_day(bars: DataFrame) -> DataFrame:
    """Add `utc_day` if it is missing. The number of bars per instrument and day is bounded."""
    return bars if DAY in bars.columns else bars.withColumn(DAY, utc_day(TIME))


def estimate_chunk_boundaries(
    df: DataFrame, order_col: Column, n_chunks: int | None = None
) -> list[float]:
    """Estimate the `order_col` values that split the rows into chunks of roughly equal size.

    Raw snapshots arrive at any rate, so a fixed time span cannot bound the chunk size. The default
    is four chunks per shuffle partition, which keeps even a single-instrument burst well below the
    size of a typical task. This eagerly scans the ordering column.
    """
    n_chunks = n_chunks or 4 * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if n_chunks == 1:
        return []
    probabilities = [k / n_chunks for k in range(1, n_chunks)]
    values = df.select(order_col.cast("double").alias("value"))
    return sorted(
        set(values.approxQuantile("value", probabilities, min(0.01, 0.25 / n_chunks)))
    )


def with_chunk_id(
    df: DataFrame, order_col: Column, boundaries: list[float]
) -> DataFrame:
    """Add `CHUNK`, the number of `boundaries` at or below each row's `order_col` value."""
    splits = [float("-inf"), *(boundaries or [0.0]), float("inf")]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_order", outputCol=CHUNK, handleInvalid="keep"
    )
    chunked = bucketizer.transform(df.withColumn("_order", order_col.cast("double")))
    return chunked.withColumn(CHUNK, F.col(CHUNK).cast("int")).drop("_order")


def with_row_position(
    df: DataFrame, chunk_col: str, condition: Column | None = None
) -> DataFrame:
    """Add each row's 1-based `position` in its instrument's time order, and `series_length`.

    If `condition` is given, both count only the rows that satisfy it.
    """
    count = F.count("*") if condition is None else F.count_if(condition)
    summary_window = Window.partitionBy(SYMBOL).orderBy(chunk_col)
    offsets = (
        df.groupBy(SYMBOL, chunk_col)
        .agg(count.alias("n"))
        .select(
            SYMBOL,
            chunk_col,
            (F.sum("n").over(summary_window) - F.col("n")).alias("_rows_before"),
            F.sum("n")
            .over(full_partition_frame(summary_window))
            .alias("series_length"),
        )
    )
    position_in_chunk = count.over(
        cumulative_frame(Window.partitionBy(SYMBOL, chunk_col).orderBy(TIME))
    )
    return (
        _join_chunk_summary(df, offsets, chunk_col)
        .withColumn("position", F.col("_rows_before") + position_in_chunk)
        .drop("_rows_before")
    )


def with_running_max(
    df: DataFrame,
    value: Column,
    order_col: str,
    chunk_col: str,
    deduplicate: bool = False,
) -> DataFrame:
    """Add each instrument's maximum `value` over preceding rows by `order_col`, and over all rows.

    The columns are `max_before` and `max_overall`. Duplicates do not affect a maximum, so
    `deduplicate` applies only to the output rows, avoiding a second shuffle for the summary.
    """
    summary_window = Window.partitionBy(SYMBOL).orderBy(chunk_col)
    summary = (
        df.groupBy(SYMBOL, chunk_col)
        .agg(F.max(value).alias("highest"))
        .select(
            SYMBOL,
            chunk_col,
            F.max("highest").over(preceding_frame(summary_window)).alias("max_before"),
            F.max("highest")
            .over(full_partition_frame(summary_window))
            .alias("max_overall"),
        )
    )
    max_in_chunk = F.max(value).over(
        preceding_frame(Window.partitionBy(SYMBOL, chunk_col).orderBy(order_col))
    )
    joined = _join_chunk_summary(
        df.distinct() if deduplicate else df, summary, chunk_col
    )
    return joined.withColumn("max_before", F.greatest("max_before", max_in_chunk))


def get_latest_bars(bars: DataFrame, n_bars: int) -> DataFrame:
    """Return each instrument's latest `n_bars` bars, ranked by `age` (1 is the most recent).

    Spark pushes a small limit below the shuffle. A larger limit is applied per day first.
    """

    def limit_per_group(df: DataFrame, *keys: Column | str) -> DataFrame:
        age = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(TIME)))
        return df.withColumn("age", age).filter(F.col("age") <= n_bars)

    pushdown_threshold = int(
        bars.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    return limit_per_group(
        (
            bars
            if n_bars <= pushdown_threshold
            else limit_per_group(bars, SYMBOL, utc_day(TIME))
        ),
        SYMBOL,
    )


def with_offsets(
    bars: DataFrame, lags: Offsets | None = None, leads: Offsets | None = None
) -> DataFrame:
    """Add lag and lead columns named `<column>_lag_<k>` and `<column>_lead_<k>`.

    Offsets count an instrument's rows in time order, regardless of gaps between them. The bars
    are shuffled once, by instrument and `utc_day`, and retain that column and partitioning.
    """
    day_window = Window.partitionBy(SYMBOL, DAY).orderBy(TIME)
    lag_specs = [
        (column, k) for column, offsets in (lags or {}).items() for k in offsets
    ]
    lead_specs = [
        (column, k) for column, offsets in (leads or {}).items() for k in offsets
    ]
    offset_cols = {
        lag_name(column, k): F.lag(column, k).over(day_window)
        for column, k in lag_specs
    }
    offset_cols |= {
        lead_name(column, k): F.lead(column, k).over(day_window)
        for column, k in lead_specs
    }
    if not offset_cols:
        return with_day(bars)
    if any(k < 1 for _, k in lag_specs + lead_specs):
        raise ValueError("Offsets must be at least 1 bar")
    padded = _add_day_overlap(
        with_day(bars),
        before=max((k for _, k in lag_specs), default=0),
        after=max((k for _, k in lead_specs), default=0),
    )
    return padded.withColumns(offset_cols).filter(F.col(DAY) == utc_day(TIME))


def _add_day_overlap(bars: DataFrame, before: int, after: int) -> DataFrame:
    """Pad each instrument's day with the preceding `before` bars and following `after` bars."""
    bar = F.struct(
        TIME, *(name for name in bars.columns if name not in (SYMBOL, DAY, TIME))
    )
    # Explicit null checks give both uses of `partitioned` the same plan, so they share a shuffle.
    partitioned = bars.filter(
        F.col(SYMBOL).isNotNull() & F.col(DAY).isNotNull()
    ).repartition(SYMBOL, DAY)

    day_window = Window.partitionBy(SYMBOL, DAY).orderBy(TIME)
    boundary_flags = {
        "_near_start": F.lag(DAY, after).over(day_window).isNull(),
        "_near_end": F.lead(DAY, before).over(day_window).isNull(),
    }
    day_summary = (
        partitioned.withColumns(boundary_flags)
        .filter(F.col("_near_start") | F.col("_near_end"))
        .groupBy(SYMBOL, DAY)
        .agg(
            F.min(TIME).alias("_host"),
            F.count("*").alias("n_bars"),
            F.sort_array(F.collect_list(F.when(F.col("_near_start"), bar))).alias(
                "head"
            ),
            F.sort_array(F.collect_list(F.when(F.col("_near_end"), bar))).alias("tail"),
        )
        .withColumn(
            "n_so_far", F.sum("n_bars").over(Window.partitionBy(SYMBOL).orderBy(DAY))
        )
    )

    # Each range frame covers the required bars plus one day's summary, across any number of days.
    range_window = Window.partitionBy(SYMBOL).orderBy("n_so_far")
    max_per_day = before + after
    overlaps = []
    if before:
        tails = F.flatten(
            F.collect_list("tail").over(
                range_window.rangeBetween(-before - max_per_day, -1)
            )
        )
        overlaps.append(F.slice(F.reverse(tails), 1, before))
    if after:
        heads = F.flatten(
            F.collect_list("head").over(
                range_window.rangeBetween(1, after + max_per_day)
            )
        )
        overlaps.append(F.slice(heads, 1, after))
    padding = day_summary.select(
        SYMBOL, DAY, "_host", F.concat(*overlaps).alias("_padding")
    )

    # Explode the padding from one bar per day to avoid the shuffle a union would require.
    bar_with_padding = F.when(
        F.col(TIME) == F.col("_host"), F.array_append("_padding", bar)
    )
    return _join_chunk_summary(partitioned, padding, DAY).select(
        SYMBOL, DAY, F.inline(bar_with_padding.otherwise(F.array(bar)))
    )


def _join_chunk_summary(df: DataFrame, summary: DataFrame, chunk_col: str) -> DataFrame:
    """Join rows to their chunk summary, using the partitioning the chunk window already needs."""
    return df.join(summary.hint("shuffle_hash"), [SYMBOL, chunk_col])
