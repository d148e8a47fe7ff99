"""Build training data from feature bars: returns, labels, model inputs and a time-based split.

Horizons and lags are measured in bars. They are always computed over an instrument's full series,
before any bars with missing values are dropped.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.config import ModelConfig, validate_test_size
from depthline.functions.direction import (
    all_not_null,
    derived_inputs,
    classify_direction,
    forward_return,
    input_lag_offsets,
    input_names,
    scoring_status,
)
from depthline.operators.checks import require_columns
from depthline.operators.cleaning import normalize_bars
from depthline.operators.joins import join_lookup
from depthline.operators.series import (
    get_latest_bars,
    with_row_position,
    with_day,
    with_offsets,
)
from depthline.schema import BAR_KEY, CLASSES, DAY, SYMBOL, TIME, lag_name, return_name
from depthline.sources.workspace import stage


def with_returns(
    bars: DataFrame, horizons: Sequence[int], keep: Iterable[str] = ()
) -> DataFrame:
    """Compute `future_return_<h>` for each horizon, retaining the mid price and `keep` features."""
    projected = normalize_bars(bars).select(*BAR_KEY, "mid_price", *keep)
    returns = [
        forward_return(horizon).alias(return_name(horizon)) for horizon in horizons
    ]
    shifted = with_offsets(projected, leads={"mid_price": horizons})
    return shifted.select(*projected.columns, DAY, *returns)


def with_target(
    bars: DataFrame, config: ModelConfig, keep: Iterable[str] = ()
) -> DataFrame:
    """Compute each bar's `future_return` over the label horizon and its direction as `target`."""
    horizon = config.target_horizon_min
    return (
        with_returns(bars, [horizon], keep)
        .withColumnRenamed(return_name(horizon), "future_return")
        .withColumn(
            "target",
            classify_direction(F.col("future_return"), config.return_threshold_bps),
        )
    )


def with_inputs(
    bars: DataFrame, lags: Iterable[int], horizons: Iterable[int] = ()
) -> DataFrame:
    """Add model inputs (null where missing) and the mid prices at `horizons` to every bar."""
    shifted = with_offsets(
        normalize_bars(bars), input_lag_offsets(lags), {"mid_price": horizons}
    )
    return shifted.withColumns(derived_inputs())


def get_complete_inputs(bars: DataFrame, config: ModelConfig) -> DataFrame:
    """Return model inputs for the bars where no input is null."""
    input_cols = input_names(config.lags)
    return (
        with_inputs(bars, config.lags)
        .filter(all_not_null(input_cols))
        .select(*BAR_KEY, *input_cols)
    )


def build_inputs_and_target(bars: DataFrame, config: ModelConfig) -> DataFrame:
    """Return every bar's model inputs, in model order, and its target. Any of them may be null."""
    horizon = config.target_horizon_min
    target = classify_direction(forward_return(horizon), config.return_threshold_bps)
    return with_inputs(bars, config.lags, [horizon]).select(
        *BAR_KEY, *input_names(config.lags), target.alias("target"), DAY
    )


def build_labelled_matrix(bars: DataFrame, config: ModelConfig) -> DataFrame:
    """Build the feature matrix from bars whose target and model inputs are all non-null."""
    return build_inputs_and_target(bars, config).filter(
        all_not_null([*input_names(config.lags), "target"])
    )


def training_size(n_rows: Column, test_size: float) -> Column:
    """Return the training row count. Uses double arithmetic, so 90 rows at 0.3 give 62."""
    validate_test_size(test_size)
    return F.floor(n_rows * (1.0 - test_size))


def split_by_time(
    matrix: DataFrame, test_size: float, is_eligible: Column | None = None
) -> DataFrame:
    """Add `split`: "test" for each instrument's last `test_size` fraction of rows, else "train".

    If `is_eligible` is given, rows that fail it are not counted and get a null split. There is no
    purge gap, so the last training labels look ahead into the test period.
    """
    is_eligible = F.lit(True) if is_eligible is None else is_eligible
    n_train = training_size(F.col("series_length"), test_size)
    split = F.when(
        is_eligible, F.when(F.col("position") <= n_train, "train").otherwise("test")
    )
    numbered = with_row_position(
        with_day(require_columns(matrix, ["target"])), DAY, is_eligible
    )
    return numbered.withColumn("split", split).drop(DAY, "position", "series_length")


def find_purge_gap_starts(
    bars: DataFrame, test_df: DataFrame, horizon: int
) -> DataFrame:
    """Find each instrument's `gap_start`, the first of the `horizon` bars before its test set.

    The labels of those bars leak information from the test period.
    """
    test_starts = stage(
        test_df.groupBy(SYMBOL).agg(F.min(TIME).alias("test_start")), "test-starts"
    )
    joined = join_lookup(bars.select(*BAR_KEY), test_starts, [SYMBOL], TIME)
    gap_bars = get_latest_bars(
        joined.filter(F.col(TIME) < F.col("test_start")), horizon
    )
    return gap_bars.groupBy(SYMBOL).agg(F.min(TIME).alias("gap_start"))


def class_counts(labelled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count `n_bars` per key and observed target, with each key's `n_labelled` and `n_classes`."""
    counts = [
        F.struct(
            F.lit(label).alias("target"),
            F.count_if(F.col("target") == label).alias("n_bars"),
        )
        for label in CLASSES
    ]
    return (
        labelled.groupBy(*keys)
        .agg(F.count("target").alias("n_labelled"), F.array(*counts).alias("counts"))
        .withColumn("counts", F.filter("counts", lambda count: count["n_bars"] > 0))
        .select(
            *keys, F.inline("counts"), "n_labelled", F.size("counts").alias("n_classes")
        )
    )


def class_distribution(labelled: DataFrame) -> DataFrame:
    """Compute the count and share of labelled bars in each target class, per instrument."""
    share = F.col("n_bars") / F.col("n_labelled")
    return class_counts(labelled, [SYMBOL]).select(
        SYMBOL, "target", "n_bars", share.alias("share")
    )


def class_weights(labelled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute balanced weights for the observed classes, with a mean row weight of 1."""
    weight = F.col("n_labelled") / (F.col("n_classes") * F.col("n_bars"))
    return class_counts(labelled, keys).select(
        *keys, "target", "n_bars", weight.alias("weight")
    )


def get_latest_inputs(bars: DataFrame, config: ModelConfig) -> DataFrame:
    """Return each instrument's latest bar with `n_bars`, a scoring `status` and model inputs."""
    lag_offsets = input_lag_offsets(config.lags)
    input_cols = input_names(config.lags)
    bars = normalize_bars(bars)
    time_desc_window = Window.partitionBy(SYMBOL).orderBy(F.desc(TIME))
    lag_exprs = {
        lag_name(column, k): F.lead(column, k).over(time_desc_window)
        for column, offsets in lag_offsets.items()
        for k in offsets
    }
    latest_bars = (
        get_latest_bars(bars, 1 + max(lag_offsets["imbalance"]))
        .withColumns(lag_exprs)
        .filter(F.col("age") == 1)
        .withColumns(derived_inputs())
        .join(bars.groupBy(SYMBOL).agg(F.count("*").alias("n_bars")), SYMBOL)
        .withColumn("status", scoring_status(F.col("n_bars"), input_cols))
    )
    has_history = F.col("status") != "short_history"
    masked_inputs = [
        F.when(has_history, F.col(name)).alias(name) for name in input_cols
    ]
    return latest_bars.select(*BAR_KEY, "n_bars", "status", *masked_inputs)
