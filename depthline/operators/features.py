"""Compute microstructure features on resampled bars or directly on snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.config import FeatureConfig
from depthline.functions.book import microstructure_features
from depthline.functions.clock import period_index
from depthline.functions.numeric import quoted
from depthline.operators.cleaning import clean_snapshots
from depthline.operators.resampling import (
    Grid,
    fill_chunks,
    split_into_grid_chunks,
    resample_snapshots,
)
from depthline.operators.rolling import rolling_in_chunks, rolling_over_rows
from depthline.operators.series import CHUNK
from depthline.schema import BAR_KEY, QUOTE_COLUMNS, SYMBOL, TIME
from depthline.sources.workspace import stage

RESUMED_AT = "_resumed_at"


def get_valid_quotes(snapshots: DataFrame, precision: str = "float") -> DataFrame:
    """Return the best quotes of each valid snapshot, without the raw columns."""
    return clean_snapshots(snapshots, precision).select(*BAR_KEY, *QUOTE_COLUMNS)


def compute_snapshot_features(
    snapshots: DataFrame, precision: str = "float"
) -> DataFrame:
    """Add microstructure features to valid snapshots, overwriting the source `spread` column."""
    return clean_snapshots(snapshots, precision).withColumns(microstructure_features())


def compute_snapshot_z_scores(snapshots: DataFrame, config: FeatureConfig) -> DataFrame:
    """Compute the mid price and its rolling statistics over valid snapshots, without resampling."""
    mid_prices = compute_snapshot_features(snapshots, config.precision).select(
        *BAR_KEY, "mid_price"
    )
    return rolling_over_rows(stage(mid_prices, "mids").rows, config.rolling_window)


def feature_bars(snapshots: DataFrame, config: FeatureConfig) -> DataFrame:
    """Build gap-filled feature bars from raw snapshots. Extra columns are resampled and filled."""
    observed_bars = resample_snapshots(
        clean_snapshots(snapshots, config.precision), config.step
    )
    return build_features_from_observed(observed_bars, config)


def build_features_from_observed(
    observed_bars: DataFrame, config: FeatureConfig
) -> DataFrame:
    """Fill the gaps between observed best-quote bars and add all features."""
    grid = Grid.of(config.step, warm_up=config.rolling_window - 1)
    return build_features_from_chunks(split_into_grid_chunks(observed_bars, grid), grid)


def build_features_from_chunks(chunks: DataFrame, grid: Grid) -> DataFrame:
    """Build feature bars for any subset of the chunks from `split_into_grid_chunks`.

    The rolling window size is the warm-up length plus one bar.
    """
    bars = fill_chunks(chunks, grid).withColumns(microstructure_features())
    feature_bars = rolling_in_chunks(
        bars, period_index(TIME, grid.step), grid.warm_up + 1
    )
    return feature_bars.filter(grid.owns()).drop(CHUNK)


def prepend_warmup_bars(warmup_bars: DataFrame, observed_bars: DataFrame) -> DataFrame:
    """Prepend each instrument's last few completed bars to its newly observed bars.

    The warm-up bars seed forward fills and rolling windows. Use `is_new_bar` to filter them out
    of the bars built from the result.
    """
    warmup_end = F.max(TIME).over(Window.partitionBy(SYMBOL)).alias(RESUMED_AT)
    tagged_warmup = warmup_bars.select(*map(quoted, observed_bars.columns), warmup_end)
    return tagged_warmup.unionByName(observed_bars, allowMissingColumns=True)


def is_new_bar() -> Column:
    """Check whether a bar is later than its instrument's warm-up (see `prepend_warmup_bars`)."""
    return F.col(RESUMED_AT).isNull() | (F.col(TIME) > F.col(RESUMED_AT))
