"""Configuration for feature generation, labelling and training."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pandas.tseries.frequencies import to_offset

Interval = str | timedelta

# Default paths for jobs and CLI commands, relative to the working directory.
DEFAULT_FEATURES_PATH = "data/features"
DEFAULT_MODEL_PATH = "models/direction"
DEFAULT_PURGE_MODELS_PATH = "models/purge-comparison"


def interval_to_micros(interval: Interval) -> int:
    """Convert an interval such as "1s", "7min" or "1h30min" to microseconds.

    Calendar units such as months have no fixed length and raise ValueError.
    """
    error_message = f"Interval must be a positive fixed length in whole microseconds, got {interval!r}"
    try:
        micros, remainder = divmod(to_offset(interval).nanos, 1000)
    except (ValueError, TypeError, AttributeError) as error:
        raise ValueError(error_message) from error
    if micros <= 0 or remainder:
        raise ValueError(error_message)
    return micros


def _require(condition: bool, name: str, constraint: str, value: object) -> None:
    if not condition:
        raise ValueError(f"{name} must be {constraint}, got {value!r}")


def validate_test_size(test_size: float) -> None:
    """Reject a test fraction that would always leave the train or test set empty."""
    _require(0 < test_size < 1, "test_size", "strictly between 0 and 1", test_size)


def is_valid_return_threshold(threshold_bps: float) -> bool:
    """Return whether the threshold for the Neutral band is finite and non-negative."""
    return 0 <= threshold_bps < math.inf


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration for building feature bars from raw snapshots.

    Attributes:
        resample_interval: Bar duration.
        rolling_window: Window size in bars, including the current bar, for the rolling mean,
            standard deviation and z-score.
        output_compression: Parquet compression codec for the feature table.
        timestamp_column: Name of the input timestamp column, renamed to `system_time` on load.
        precision: "float" rounds best quotes to single precision; "double" leaves them unchanged.
            Arithmetic on them always uses double precision.
        symbol_column: Name of the CSV column holding each row's instrument. If unset, or if the
            field is empty, the row falls back to its source file's instrument.
    """

    resample_interval: Interval = "1s"
    rolling_window: int = 1000
    output_compression: str = "snappy"
    timestamp_column: str = "system_time"
    precision: str = "float"
    symbol_column: str = ""

    def __post_init__(self) -> None:
        interval_to_micros(self.resample_interval)
        _require(
            self.rolling_window >= 1,
            "rolling_window",
            "at least 1",
            self.rolling_window,
        )
        is_supported = self.precision in ("float", "double")
        _require(is_supported, "precision", "'float' or 'double'", self.precision)

    @property
    def input_columns(self) -> dict[str, str]:
        """Input column names, as keyword arguments for a loader."""
        return {
            "timestamp_column": self.timestamp_column,
            "symbol_column": self.symbol_column,
        }

    @property
    def step(self) -> int:
        """Bar duration in microseconds."""
        return interval_to_micros(self.resample_interval)


MINUTE_FEATURES = FeatureConfig(resample_interval="1min", rolling_window=200)


@dataclass(frozen=True)
class ModelConfig:
    """Configuration for labelling, the train/test split and direction model training.

    Attributes:
        target_horizon_min: Label horizon in bars (minutes for one-minute bars).
        return_threshold_bps: Returns within this many basis points of zero are Neutral.
        lags: Lag offsets for the imbalance and z-score features. They are sorted and
            deduplicated, and offsets below 1 are dropped.
        test_size: Fraction of each instrument's bars held out, taken from the end of the series.
        confidence_threshold: Minimum probability for a prediction to count as a signal.
        n_estimators: Number of boosting rounds.
        learning_rate: Shrinkage factor applied to the trees.
        max_depth: Maximum tree depth; if zero or negative, only `max_leaves` applies.
        max_leaves: Maximum leaves per tree. Trees grow level-wise, so 31 allows a depth of 4.
        min_leaf_rows: Minimum number of rows in each child of a split.
        max_bins: Maximum number of bins per feature when searching for splits.
        seed: Random seed for training.
    """

    target_horizon_min: int = 5
    return_threshold_bps: float = 2.0
    lags: tuple[int, ...] = (1, 2, 3)
    test_size: float = 0.2
    confidence_threshold: float = 0.6
    n_estimators: int = 500
    learning_rate: float = 0.05
    max_depth: int = 6
    max_leaves: int = 31
    min_leaf_rows: int = 20
    max_bins: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        lags = {lag for lag in self.lags if lag is not None and lag >= 1}
        object.__setattr__(self, "lags", tuple(sorted(lags)))
        validate_test_size(self.test_size)
        minimums = {
            "target_horizon_min": 1,
            "n_estimators": 0,
            "max_leaves": 2,
            "min_leaf_rows": 1,
            "max_bins": 2,
        }
        for name, minimum in minimums.items():
            _require(
                getattr(self, name) >= minimum,
                name,
                f"at least {minimum}",
                getattr(self, name),
            )
        threshold_bps = self.return_threshold_bps
        rate = self.learning_rate
        _require(
            is_valid_return_threshold(threshold_bps),
            "return_threshold_bps",
            "finite and at least 0",
            threshold_bps,
        )
        _require(0 < rate <= 1, "learning_rate", "above 0 and at most 1", rate)

    @property
    def tree_depth(self) -> int:
        """Maximum depth allowed by `max_depth`, `max_leaves` and MLlib's limit of 30."""
        depth_limit = min(self.max_leaves.bit_length() - 1, 30)
        return min(self.max_depth, depth_limit) if self.max_depth > 0 else depth_limit
