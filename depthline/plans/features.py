"""Queries that build feature bars from snapshots and incrementally update a feature table."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.config import MINUTE_FEATURES, FeatureConfig, Interval
from depthline.jobs import etl
from depthline.jobs.daily import DailyFeatureTable
from depthline.operators.changes import compute_quote_changes
from depthline.operators.cleaning import clean_snapshots
from depthline.operators.features import (
    build_features_from_observed,
    compute_snapshot_features,
    compute_snapshot_z_scores,
    get_valid_quotes,
)
from depthline.operators.resampling import resample_snapshots
from depthline.plans.ingest import restore_capture_folder
from depthline.schema import (
    BAR_COLUMNS,
    BAR_KEY,
    DAY,
    QUOTE_COLUMNS,
    REQUIRED_COLUMNS,
    SEQ,
    SYMBOL,
    TIME,
)
from depthline.sources.tables import read_table, table_path
from depthline.sources.workspace import scratch_path

MICROSTRUCTURE = ("mid_price", "spread", "imbalance", "weighted_mid")
FEATURES = (*QUOTE_COLUMNS, *MICROSTRUCTURE, "rolling_mean", "rolling_std", "z_score")


def snapshot_microstructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute best quotes, mid price, spread, imbalance and weighted mid per valid snapshot."""
    features_df = compute_snapshot_features(_read_snapshots(spark, data_dir))
    return features_df.select(*BAR_KEY, SEQ, *QUOTE_COLUMNS, *MICROSTRUCTURE)


def snapshot_rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's rolling mean, stddev and z-score over 1,000 valid snapshots."""
    return compute_snapshot_z_scores(_read_snapshots(spark, data_dir), FeatureConfig())


def resample_observed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null value of each raw column for every minute with a valid snapshot."""
    valid_df = clean_snapshots(_read_snapshots(spark, data_dir)).drop(*QUOTE_COLUMNS)
    bars_df = resample_snapshots(
        valid_df, MINUTE_FEATURES.step, n_snapshots=F.count("*")
    )
    return bars_df.select(
        *BAR_KEY, "n_snapshots", *valid_df.drop(*BAR_KEY, SEQ).columns
    )


def clean_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forward-filled minute bars of best quotes, with a fill flag and source quote time."""
    return etl.clean_quote_bars(_read_snapshots(spark, data_dir), MINUTE_FEATURES)


def resample_custom_interval(
    spark: SparkSession, data_dir: str, interval: Interval = "7min"
) -> DataFrame:
    """Build feature bars at a fixed interval, aligned to midnight of each instrument's first day."""
    config = replace(MINUTE_FEATURES, resample_interval=interval)
    observed_df = resample_snapshots(
        get_valid_quotes(_read_snapshots(spark, data_dir)), config.step
    )
    return build_features_from_observed(observed_df, config).select(
        *BAR_KEY, *BAR_COLUMNS
    )


def multi_resolution_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the snapshots once, then write 1-, 5- and 60-minute feature bars separately."""
    output_path = scratch_path(spark, "resolutions")
    bars_df = etl.build_resolutions(
        _read_snapshots(spark, data_dir), output_path, (1, 5, 60), MINUTE_FEATURES
    )
    return bars_df.select("interval_minutes", *BAR_KEY, *BAR_COLUMNS)


def etl_csv_to_minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute feature table from the CSV captures, write it and read it back."""
    features_df = _build_feature_table(
        spark, restore_capture_folder(spark, data_dir), MINUTE_FEATURES
    )
    return features_df.select(*BAR_KEY, *FEATURES)


def etl_parquet_to_minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute feature table from the Parquet snapshots, passing raw columns through."""
    features_df = _build_feature_table(
        spark, table_path(data_dir, "book_snapshots"), MINUTE_FEATURES
    )
    return features_df.select(*features_df.drop(*FEATURES).columns, *FEATURES)


def etl_ticks_to_second_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from ticks with the default one-second bars and 1,000-bar window."""
    features_df = _build_feature_table(
        spark, table_path(data_dir, "book_ticks"), FeatureConfig()
    )
    return features_df.select(*BAR_KEY, *FEATURES)


def late_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute quote bars that late-arriving snapshots insert, update or delete."""
    late_df = read_table(spark, data_dir, "late_snapshots")
    return compute_quote_changes(
        _read_snapshots(spark, data_dir), late_df, MINUTE_FEATURES
    )


def merge_late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minute feature table, merge in late-arriving snapshots and read it back."""
    history_df = _read_top_of_book(spark, data_dir, "book_snapshots")
    table = _create_daily_table(spark)
    table.build(history_df)
    table.merge(history_df, _read_top_of_book(spark, data_dir, "late_snapshots"))
    return table.read().select(*BAR_KEY, *BAR_COLUMNS)


def backfill_feature_day(
    spark: SparkSession, data_dir: str, day: date = date(2024, 2, 29)
) -> DataFrame:
    """Write the minute feature table, then backfill one daily partition in place and return it."""
    snapshots_df = _read_top_of_book(spark, data_dir, "book_snapshots")
    table = _create_daily_table(spark)
    table.build(snapshots_df)
    table.backfill(snapshots_df, day)
    return table.read().filter(F.col(DAY) == day).select(*BAR_KEY, *BAR_COLUMNS)


def resume_daily_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the minute feature table incrementally by day and summarize it per instrument and day."""
    table = _create_daily_table(spark)
    table.extend(_read_top_of_book(spark, data_dir, "book_snapshots"))
    daily_groups = table.read().groupBy(SYMBOL, DAY)
    return daily_groups.agg(
        F.count("*").alias("n_bars"),
        F.min_by("z_score", TIME).alias("first_z_score"),
        F.max_by("mid_price", TIME).alias("last_mid_price"),
        F.avg(F.abs("z_score")).alias("mean_abs_z_score"),
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_snapshots")


def _read_top_of_book(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(spark, data_dir, table_name).select(
        SEQ, SYMBOL, *REQUIRED_COLUMNS
    )


def _build_feature_table(
    spark: SparkSession, input_path: str, config: FeatureConfig
) -> DataFrame:
    output_path = scratch_path(spark, "features")
    return etl.build_feature_table(spark, input_path, output_path, config).features


def _create_daily_table(spark: SparkSession) -> DailyFeatureTable:
    return DailyFeatureTable(
        spark, scratch_path(spark, "daily-features"), MINUTE_FEATURES
    )
