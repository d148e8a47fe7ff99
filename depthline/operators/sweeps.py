"""Parameter sweeps that evaluate multiple training settings in a single pass over the bars.

`settings` are the rows of a settings table, as returned by `sources.settings.read_settings`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from depthline.config import ModelConfig, is_valid_return_threshold
from depthline.functions.direction import (
    all_not_null,
    classify_direction,
    forward_return,
    input_names,
)
from depthline.operators.cleaning import normalize_bars
from depthline.operators.dataset import training_size, with_inputs, with_returns
from depthline.operators.series import with_offsets
from depthline.schema import BAR_KEY, CLASSES, SYMBOL, lag_name, return_name


def label_balance(bars: DataFrame, settings: Sequence[Row]) -> DataFrame:
    """Count bars per class, and unlabelled bars, for each valid horizon and return threshold."""
    settings = [s for s in settings if has_usable_label(s)]

    def build_counts(setting: Row) -> list[Column]:
        future_return = F.col(return_name(setting.target_horizon_min))
        target = classify_direction(future_return, setting.return_threshold_bps)
        class_counts = [F.count_if(target == label) for label in CLASSES]
        return [
            F.lit(setting.config_id),
            *class_counts,
            F.count_if(future_return.isNull()),
        ]

    count_structs = _table(
        [build_counts(setting) for setting in settings],
        "config_id long, n_bearish long, n_neutral long, n_bullish long, n_unlabelled long",
    )
    horizons = sorted({s.target_horizon_min for s in settings})
    return (
        with_returns(bars, horizons)
        .agg(count_structs.alias("table"))
        .select(F.inline("table"))
    )


def lagged_values(bars: DataFrame, settings: Sequence[Row]) -> DataFrame:
    """Return the lagged imbalance and z-score, one row per bar and lag used by any setting."""
    lags = _all_lags(settings)
    columns = ("imbalance", "z_score")
    projected = normalize_bars(bars).select(*BAR_KEY, *columns)
    lag_structs = _table(
        [
            [F.lit(lag), *(F.col(lag_name(column, lag)) for column in columns)]
            for lag in lags
        ],
        "lag_bars int, imbalance_lag double, z_score_lag double",
    )
    return with_offsets(projected, dict.fromkeys(columns, lags)).select(
        *BAR_KEY, F.inline(lag_structs)
    )


def dataset_row_counts(bars: DataFrame, settings: Sequence[Row]) -> DataFrame:
    """Count loaded, labelled, complete, train and test bars per valid setting and instrument."""
    settings = [s for s in settings if has_usable_split(s)]

    def build_counts(setting: Row) -> list[Column]:
        is_labelled = forward_return(setting.target_horizon_min).isNotNull()
        is_complete = all_not_null(input_names(_all_lags([setting])))
        n_usable = F.count_if(is_labelled & is_complete)
        n_train = training_size(n_usable, setting.test_size)
        row_counts = [F.count("*"), F.count_if(is_labelled), F.count_if(is_complete)]
        return [
            F.lit(setting.config_id),
            F.col(SYMBOL),
            *row_counts,
            n_train,
            n_usable - n_train,
        ]

    count_structs = _table(
        [build_counts(setting) for setting in settings],
        "config_id long, symbol string, n_loaded long, n_labelled long, n_complete long, "
        "n_train long, n_test long",
    )
    inputs = with_inputs(
        bars, _all_lags(settings), sorted({s.target_horizon_min for s in settings})
    )
    return (
        inputs.groupBy(SYMBOL)
        .agg(count_structs.alias("table"))
        .select(F.inline("table"))
    )


def has_usable_label(setting: Row) -> bool:
    """Return whether a setting's horizon and return threshold define a valid label."""
    return setting.target_horizon_min >= 1 and is_valid_return_threshold(
        setting.return_threshold_bps
    )


def has_usable_split(setting: Row) -> bool:
    """Return whether a setting's horizon and test fraction define a valid train/test split."""
    return setting.target_horizon_min >= 1 and 0 < setting.test_size < 1


def _all_lags(settings: Sequence[Row]) -> tuple[int, ...]:
    return ModelConfig(
        lags=tuple(lag for setting in settings for lag in setting.lags)
    ).lags


def _table(rows: list[list[Column]], schema: str) -> Column:
    """Build an array of structs from rows of expressions, typed even when empty."""
    row_type = f"struct<{schema}>"
    return F.array(*(F.struct(*row).cast(row_type) for row in rows)).cast(
        f"array<{row_type}>"
    )
