"""Exact and approximate quantiles for groups of any size.

Spark's exact `percentile` holds a group's distinct values in one task's memory. This module
instead uses histograms to narrow the value ranges around the target ranks, by about 1000x per
pass, and only sorts ranges of at most `SORT_LIMIT` rows.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depthline.operators.joins import join_lookup
from depthline.sources.tables import Written
from depthline.sources.workspace import stage

SORT_LIMIT = 200_000
HISTOGRAM_BINS = 1024

# The relative rank error of an approximate quantile is at most 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def interpolated_quantile(
    value: Column,
    first_rank: Column,
    last_rank: Column,
    n_values: Column,
    prob: Fraction,
    over: WindowSpec | None = None,
) -> Column:
    """Build an aggregate for the quantile at 0-based sorted position `prob * (n_values - 1)`.

    Each row's value occupies positions `first_rank` to `last_rank`. Only the rows adjacent to the
    quantile are required. Positions are scaled to integers, so a quantile that falls on a value
    returns that value exactly.
    """
    position = (n_values - 1) * prob.numerator
    scale = prob.denominator
    lower = F.max(F.when(first_rank * scale <= position, value))
    upper = F.min(F.when(last_rank * scale >= position, value))
    if over is not None:
        lower, upper = lower.over(over), upper.over(over)
    return lower + (upper - lower) * (position % scale / scale)


def compute_approx_quantiles(
    rows: DataFrame, keys: Sequence[str], column: str, probs: Sequence[Fraction]
) -> DataFrame:
    """Compute `n_values` and a `quantiles` array per non-empty group using one-pass sketches."""
    estimates = F.percentile_approx(
        column, [float(prob) for prob in probs], APPROX_ACCURACY
    )
    return (
        rows.groupBy(*keys)
        .agg(F.count(column).alias("n_values"), estimates.alias("quantiles"))
        .filter(F.col("n_values") > 0)
    )


def compute_exact_quantiles(
    rows: DataFrame, keys: Sequence[str], column: str, probs: Sequence[Fraction]
) -> DataFrame:
    """Compute `n_values` and a linearly interpolated `quantiles` array per non-empty group.

    `rows` is scanned once per pass, so it should be cheap to recompute. If `keys` is empty, all
    rows form a single group.
    """
    values = rows.filter(F.col(column).isNotNull()).select(
        *keys, F.col(column).alias("value"), F.hash(*rows.columns).alias("row_hash")
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    range_metrics = {
        "n_too_wide": F.count_if((F.col("n_inside") > SORT_LIMIT) & (low < high))
    }

    initial_ranges = (
        values.groupBy(*keys)
        .agg(*_range_bounds())
        .filter(F.col("n_inside") > 0)
        .withColumns({"n_values": F.col("n_inside"), "n_below": F.lit(0).cast("long")})
    )
    ranges = stage(initial_ranges, "ranges", metrics=range_metrics)
    while ranges.metrics["n_too_wide"]:
        bucket = F.width_bucket(value, low, high, F.lit(HISTOGRAM_BINS))
        ranges = stage(
            _narrow_ranges(values, ranges, keys, probs, bucket),
            "ranges",
            metrics=range_metrics,
        )

    rank_bounds = F.col("n_below"), F.col("n_below") + F.col("n_inside") - 1
    quantiles = [
        interpolated_quantile(low, *rank_bounds, F.col("n_values"), prob)
        for prob in probs
    ]
    single_value_ranges = _narrow_ranges(values, ranges, keys, probs, slot=value)
    return single_value_ranges.groupBy(*keys, "n_values").agg(
        F.array(*quantiles).alias("quantiles")
    )


def _narrow_ranges(
    values: DataFrame,
    ranges: Written,
    keys: Sequence[str],
    probs: Sequence[Fraction],
    slot: Column,
) -> DataFrame:
    """Bucket each range by `slot` and return the buckets bracketing a quantile as new ranges."""
    buckets = (
        _with_range(values, ranges, keys)
        .filter(F.col("value").between(F.col("low"), F.col("high")))
        .groupBy(*keys, "n_values", "n_below", slot.alias("slot"))
        .agg(*_range_bounds())
    )
    range_window = Window.partitionBy(*keys, "n_below").orderBy("slot")
    n_below = (
        F.col("n_below") + F.sum("n_inside").over(range_window) - F.col("n_inside")
    )
    brackets_quantile = " or ".join(
        f"((n_values - 1) * {prob.numerator} > (n_below - 1) * {prob.denominator} and "
        f"(n_values - 1) * {prob.numerator} < (n_below + n_inside) * {prob.denominator})"
        for prob in probs
    )
    return buckets.withColumn("n_below", n_below).filter(brackets_quantile).drop("slot")


def _with_range(values: DataFrame, ranges: Written, keys: Sequence[str]) -> DataFrame:
    if keys:
        return join_lookup(values, ranges, keys, spread_by="row_hash")
    # A single global group has at most two ranges per quantile, so inline them in a CASE expression.
    range_expr = F.lit(None).cast(ranges.rows.schema)
    for row in ranges.rows.collect():
        literal = F.struct(*map(F.lit, row)).cast(ranges.rows.schema)
        range_expr = F.when(
            F.col("value").between(row.low, row.high), literal
        ).otherwise(range_expr)
    return values.withColumn("range", range_expr).select("value", "range.*")


def _range_bounds() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n_inside"),
    ]
