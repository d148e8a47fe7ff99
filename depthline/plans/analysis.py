"""Analytical queries on imbalance, returns and market regimes."""

from pyspark.sql import DataFrame, SparkSession

from depthline.config import MINUTE_FEATURES, ModelConfig
from depthline.functions.book import microstructure_features
from depthline.jobs.analysis import (
    IncrementalSpreadCaps,
    export_panels,
    analyze_imbalance,
)
from depthline.operators import regimes, studies
from depthline.operators.features import compute_snapshot_features, get_valid_quotes
from depthline.operators.resampling import fill_grid, resample_snapshots
from depthline.sources.tables import read_table, table_path
from depthline.sources.workspace import scratch_path


def imbalance_return_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's imbalance-return correlations (1, 5, 10 bars) and quintile means."""
    return analyze_imbalance(spark, table_path(data_dir, "feature_bars"))


def imbalance_quintile_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bar its exact per-instrument imbalance quintile."""
    return studies.assign_imbalance_quintiles(_bars(spark, data_dir))


def pooled_return_by_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean returns per exact imbalance quintile across all instruments."""
    return studies.compute_pooled_quintile_returns(_bars(spark, data_dir))


def approx_return_by_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean 5-bar return per approximate imbalance quintile across all instruments."""
    return studies.estimate_quintile_returns(_bars(spark, data_dir))


def approx_imbalance_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate imbalance quintile edges over each instrument's valid snapshots."""
    return studies.estimate_quintile_edges(_load_snapshot_features(spark, data_dir))


def daily_imbalance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate imbalance with forward returns per instrument and day."""
    return studies.compute_daily_correlation(_bars(spark, data_dir))


def imbalance_signal_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the decay of the imbalance-return correlation over horizons of 1 to 60 bars."""
    return studies.compute_signal_decay(_bars(spark, data_dir))


def weighted_mid_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weighted mid and plain mid as forecasts of the next minute's mid."""
    quotes = get_valid_quotes(read_table(spark, data_dir, "book_snapshots"))
    step = MINUTE_FEATURES.step
    bars = fill_grid(resample_snapshots(quotes, step), step).withColumns(
        microstructure_features()
    )
    return studies.compute_weighted_mid_accuracy(bars)


def market_regime_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the chart data for price, capped spread, pressure and z-score."""
    return export_panels(
        spark, table_path(data_dir, "feature_bars"), scratch_path(spark, "panels")
    )


def hourly_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample long histories to one chart point per hour, preserving the extremes."""
    return regimes.compute_hourly_extremes(_bars(spark, data_dir))


def daily_spread_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's exact daily 99th-percentile spread and count the bars above it."""
    return regimes.compute_daily_spread_caps(_bars(spark, data_dir))


def approx_spread_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99th-percentile spread over each instrument's valid snapshots."""
    return regimes.estimate_spread_caps(_load_snapshot_features(spark, data_dir))


def approx_running_spread_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instrument's cumulative spread cap by day from stored mergeable sketches."""
    caps = IncrementalSpreadCaps(spark, scratch_path(spark, "spread-caps"))
    caps.extend(_bars(spark, data_dir))
    return caps.read()


def pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bars with buy or sell pressure."""
    return regimes.find_pressure_runs(_bars(spark, data_dir))


def zscore_anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where the z-score stays above +2 or below -2, along with their peaks."""
    return regimes.find_anomaly_runs(_bars(spark, data_dir))


def returns_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label counts and the mean 5-bar forward return by pressure and z-score band."""
    return regimes.compute_regime_returns(_bars(spark, data_dir), ModelConfig())


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_bars")


def _load_snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_snapshot_features(read_table(spark, data_dir, "book_snapshots"))
