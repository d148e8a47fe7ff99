"""Queries that label bars, build model inputs and split them for training."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from depthline.config import MINUTE_FEATURES, ModelConfig
from depthline.functions.direction import class_name
from depthline.jobs.etl import build_training_set
from depthline.operators import dataset, sweeps
from depthline.operators.cleaning import deduplicate_feed
from depthline.operators.studies import STUDY_HORIZONS
from depthline.schema import BAR_KEY, return_name
from depthline.sources.settings import read_settings
from depthline.sources.tables import read_table
from depthline.sources.workspace import scratch_path

DEFAULTS = ModelConfig()


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's forward return over the next 1, 5 and 10 bars."""
    returns_df = dataset.with_returns(_bars(spark, data_dir), STUDY_HORIZONS)
    return returns_df.select(*BAR_KEY, *map(return_name, STUDY_HORIZONS))


def direction_labels(
    spark: SparkSession, data_dir: str, config: ModelConfig = DEFAULTS
) -> DataFrame:
    """Return each bar's direction over the label horizon as a numeric label and a class name."""
    labelled_df = dataset.with_target(_bars(spark, data_dir), config)
    return labelled_df.select(
        *BAR_KEY, "target", class_name(F.col("target")).alias("target_name")
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target class distribution per instrument."""
    return dataset.class_distribution(
        dataset.with_target(_bars(spark, data_dir), DEFAULTS)
    )


def label_config_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance for each stored config's horizon and return threshold."""
    return sweeps.label_balance(_bars(spark, data_dir), _settings(spark, data_dir))


def engineer_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten model inputs, dropping bars where any input is null."""
    return dataset.get_complete_inputs(_bars(spark, data_dir), DEFAULTS)


def configured_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's lagged imbalance and z-score for every lag in the stored configs."""
    return sweeps.lagged_values(_bars(spark, data_dir), _settings(spark, data_dir))


def chronological_split(
    spark: SparkSession, data_dir: str, config: ModelConfig = DEFAULTS
) -> DataFrame:
    """Split the labelled input matrix, holding out each instrument's latest rows for testing."""
    matrix_df = dataset.build_labelled_matrix(_bars(spark, data_dir), config)
    return dataset.split_by_time(matrix_df, config.test_size)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so that Neutral bars do not dominate training."""
    train_df = chronological_split(spark, data_dir).filter(F.col("split") == "train")
    return dataset.class_weights(train_df)


def dataset_stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, labelled, complete, train and test rows per stored config and instrument."""
    return sweeps.dataset_row_counts(_bars(spark, data_dir), _settings(spark, data_dir))


def latest_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs of each instrument's latest live bar and whether it can be scored."""
    live_bars_df = deduplicate_feed(read_table(spark, data_dir, "bar_feed"))
    return dataset.get_latest_inputs(live_bars_df, DEFAULTS)


def snapshots_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a training set of model inputs and targets from raw snapshots."""
    snapshots_df = read_table(spark, data_dir, "book_snapshots")
    return build_training_set(
        snapshots_df, scratch_path(spark, "matrix"), MINUTE_FEATURES, DEFAULTS
    )


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_bars")


def _settings(spark: SparkSession, data_dir: str) -> list[Row]:
    return read_settings(read_table(spark, data_dir, "ml_configs"))
