"""Find runs of consecutive bars in the same state (gaps and islands), across day boundaries."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from depthline.operators.series import cumulative_frame, with_day
from depthline.schema import DAY, SYMBOL, TIME

# A per-bar expression and an aggregate that can merge its partial results, e.g. sum, min or max.
Measure = tuple[Column, Callable[[Column], Column]]


def find_state_runs(
    bars: DataFrame, state_col: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return one row per maximal run of an instrument's bars with the same `state_col` value.

    Each run has `start_time`, `end_time`, `n_bars` and the given measures; `is_open` flags the run
    that ends at the instrument's last bar. Runs are computed per day, and only each day's first
    and last runs are candidates for merging across days.
    """
    measures = {
        "start_time": (F.col(TIME), F.min),
        "end_time": (F.col(TIME), F.max),
        "n_bars": (F.lit(1), F.sum),
        **measures,
    }
    day_window = Window.partitionBy(SYMBOL, DAY).orderBy(TIME)
    daily_runs = (
        _assign_run_ids(with_day(bars), _changes(state_col, day_window), day_window)
        .groupBy(SYMBOL, DAY, "_run", state_col)
        .agg(
            ((F.col("_run") == 1) | F.max("_is_last")).alias("_at_edge"),
            *(
                agg_func(value).alias(name)
                for name, (value, agg_func) in measures.items()
            ),
        )
    )

    # An instrument's day-boundary runs share a partition (null `_lane`); the rest partition by day.
    keyed_runs = daily_runs.withColumn("_lane", F.when(~F.col("_at_edge"), F.col(DAY)))
    merge_window = Window.partitionBy(SYMBOL, "_lane").orderBy("start_time")
    is_run_start = (F.col("_run") > 1) | _changes(state_col, merge_window)
    return (
        _assign_run_ids(keyed_runs, is_run_start, merge_window)
        .groupBy(SYMBOL, "_lane", "_run", state_col)
        .agg(
            *(
                agg_func(F.col(name)).alias(name)
                for name, (_, agg_func) in measures.items()
            ),
            F.max(F.col("_at_edge") & F.col("_is_last")).alias("is_open"),
        )
        .drop("_lane", "_run")
    )


def _changes(state_col: str, window: WindowSpec) -> Column:
    return ~F.col(state_col).eqNullSafe(F.lag(state_col).over(window))


def _assign_run_ids(
    df: DataFrame, is_run_start: Column, window: WindowSpec
) -> DataFrame:
    flags = {"_starts": is_run_start, "_is_last": F.lead(SYMBOL).over(window).isNull()}
    run_id = F.count_if("_starts").over(cumulative_frame(window))
    return df.withColumns(flags).withColumn("_run", run_id)
