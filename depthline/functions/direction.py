"""Column expressions for returns, direction labels, model features and predictions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthline.functions.numeric import BPS_PER_UNIT, safe_divide
from depthline.schema import (
    BEARISH,
    BULLISH,
    CLASS_NAMES,
    CLASSES,
    NEUTRAL,
    PROBABILITY_COLUMNS,
    lag_name,
    lead_name,
)

# Lag offsets, in bars, for the imbalance delta features.
DELTA_OFFSETS = (1, 3, 5)

# Minimum number of bars, including the current one, required to forecast an instrument.
MIN_HISTORY = 10


def price_return(start_price: Column, end_price: Column) -> Column:
    """Compute the simple return from `start_price` to `end_price`."""
    return safe_divide(end_price, start_price) - 1


def forward_return(horizon: int) -> Column:
    """Compute the forward return over `horizon` bars. Requires the mid-price lead column."""
    return price_return(F.col("mid_price"), F.col(lead_name("mid_price", horizon)))


def classify_direction(future_return: Column, threshold_bps: float) -> Column:
    """Label a return 1 or -1 if strictly outside the Neutral band, 0 if inside, null if missing."""
    threshold = threshold_bps / BPS_PER_UNIT
    return (
        F.when(future_return > threshold, BULLISH)
        .when(future_return < -threshold, BEARISH)
        .when(future_return.isNotNull(), NEUTRAL)
    )


def class_name(direction: Column) -> Column:
    """Map a direction label to its class name, preserving nulls."""
    return F.get(F.lit([CLASS_NAMES[label] for label in CLASSES]), direction - BEARISH)


def input_names(lags: Sequence[int]) -> list[str]:
    """Return the feature column names in the order the model expects."""
    return [
        *(f"imbalance_delta_{offset}" for offset in DELTA_OFFSETS),
        "rel_spread",
        *(lag_name(column, lag) for column in ("imbalance", "z_score") for lag in lags),
    ]


def input_lag_offsets(lags: Iterable[int]) -> dict[str, list[int]]:
    """Return the lag offsets, per column, required to compute the model features."""
    lags = set(lags)
    return {"imbalance": sorted(lags.union(DELTA_OFFSETS)), "z_score": sorted(lags)}


def derived_inputs() -> dict[str, Column]:
    """Return the model features other than plain lags.

    Requires the lag columns specified by `input_lag_offsets`. Training, batch scoring and
    streaming scoring all share these definitions.
    """
    deltas = {
        f"imbalance_delta_{offset}": F.col("imbalance")
        - F.col(lag_name("imbalance", offset))
        for offset in DELTA_OFFSETS
    }
    return {**deltas, "rel_spread": safe_divide(F.col("spread"), F.col("mid_price"))}


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all the given columns are non-null."""
    condition = F.lit(True)
    for name in columns:
        condition &= F.col(name).isNotNull()
    return condition


def scoring_status(n_bars: Column, feature_columns: Iterable[str]) -> Column:
    """Return a bar's scoring status: "short_history", "missing_inputs" or "ok"."""
    return (
        F.when(n_bars < MIN_HISTORY, "short_history")
        .when(all_not_null(feature_columns), "ok")
        .otherwise("missing_inputs")
    )


def confidence() -> Column:
    """Return the highest non-null class probability."""
    return F.greatest(*PROBABILITY_COLUMNS)


def predicted_class() -> Column:
    """Return the most probable class (lowest label on ties), or null if all probabilities are null."""
    max_prob = confidence()
    matches = [
        F.when(F.col(prob_col) == max_prob, label)
        for prob_col, label in zip(PROBABILITY_COLUMNS, CLASSES)
    ]
    return F.coalesce(*matches)


def gated_signal(threshold: float) -> Column:
    """Return `prediction`, or Neutral if `confidence` is below the threshold."""
    return F.when(F.col("confidence") < threshold, NEUTRAL).otherwise(
        F.col("prediction")
    )


def probability_map() -> Column:
    """Return a map of class name to probability, or null for an unscored row."""
    class_names = F.lit([CLASS_NAMES[label] for label in CLASSES])
    return F.when(
        confidence().isNotNull(),
        F.map_from_arrays(class_names, F.array(*PROBABILITY_COLUMNS)),
    )
