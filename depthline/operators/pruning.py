"""Prune snapshots to those needed for a time range of bars, without shuffling the rest."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.functions.book import best_quotes, is_valid_book
from depthline.functions.clock import HOUR_MICROS, period_index
from depthline.functions.numeric import nullify_non_finite, quoted
from depthline.operators.checks import require_columns
from depthline.operators.joins import join_lookup
from depthline.schema import BAR_KEY, SEQ, SYMBOL, TIME
from depthline.sources.workspace import stage


def prune_snapshots(
    snapshots: DataFrame, start: datetime, end: datetime, precision: str = "float"
) -> DataFrame:
    """Return a subset of snapshots that yields the same bars from `start` to `end` as the full set.

    The last row to arrive for an hour is never superseded, so it is guaranteed to survive cleaning
    if its book is valid. These rows set the bounds: the lower bound covers, for each column, the
    latest one before `start` with a non-null value, and the upper bound is the first one at or
    after `end`. If there is no such row, that side is unbounded.
    """
    quotes = nullify_non_finite(require_columns(snapshots)).withColumns(
        best_quotes(precision)
    )
    value_cols = [
        F.col(quoted(name)) for name in quotes.columns if name not in (*BAR_KEY, SEQ)
    ]
    time = F.col(TIME)
    valid_time = F.when(is_valid_book(), F.col(TIME))
    times_before_start = [
        F.when(value.isNotNull() & (time < start), valid_time) for value in value_cols
    ]

    hourly_bounds = quotes.groupBy(SYMBOL, period_index(TIME, HOUR_MICROS)).agg(
        F.array(*(F.max_by(ts, SEQ) for ts in times_before_start)).alias("sure"),
        F.array(*(F.min(ts) for ts in times_before_start)).alias("oldest"),
        F.max_by(F.when(time >= end, valid_time), SEQ).alias("sure_after"),
    )
    lower_bounds = [
        F.expr(f"coalesce(max(sure[{i}]), min(oldest[{i}]))")
        for i in range(len(value_cols))
    ]
    bounds = hourly_bounds.groupBy(SYMBOL).agg(
        F.least(F.lit(start), *lower_bounds).alias("_from"),
        F.min("sure_after").alias("_to"),
    )
    return (
        join_lookup(snapshots, stage(bounds, "bounds"), [SYMBOL], spread_by=SEQ)
        .filter(time.between(F.col("_from"), F.coalesce("_to", time)))
        .drop("_from", "_to")
    )
