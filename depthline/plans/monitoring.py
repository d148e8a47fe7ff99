"""Queries that decode logged class probabilities and monitor deployed models."""

from pyspark.sql import DataFrame, SparkSession

from depthline.config import ModelConfig
from depthline.functions.direction import input_names
from depthline.operators import evaluation, signals
from depthline.operators.backtest import backtest
from depthline.operators.cleaning import deduplicate_feed
from depthline.operators.dataset import get_complete_inputs
from depthline.operators.drift import compute_input_drift
from depthline.operators.evaluation import confusion_cells
from depthline.operators.series import with_day
from depthline.operators.signals import MODEL
from depthline.schema import DAY, SYMBOL
from depthline.sources.tables import read_table
from depthline.sources.workspace import stage

DEFAULTS = ModelConfig()
THRESHOLD = DEFAULTS.confidence_threshold
HORIZON = DEFAULTS.target_horizon_min


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode current predictions into direction, confidence, ISO timestamp and threshold flag."""
    return signals.format_predictions(_load_predictions(spark, data_dir), THRESHOLD)


def confidence_gated_signals(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Convert current predictions to trade signals, using Neutral below the confidence threshold."""
    return signals.build_trade_signals(_load_predictions(spark, data_dir), threshold)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix of actual versus predicted direction."""
    confusion_counts = confusion_cells(
        _load_labelled_predictions(spark, data_dir), [MODEL]
    )
    return evaluation.confusion_table(confusion_counts, "n_scores").drop("support")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support by model, with averages and accuracy."""
    return evaluation.class_report(
        confusion_cells(_load_labelled_predictions(spark, data_dir), [MODEL])
    )


def directional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bullish and Bearish class metrics and overall accuracy per model and instrument."""
    confusion_counts = confusion_cells(
        _load_labelled_predictions(spark, data_dir), [MODEL, SYMBOL]
    )
    return evaluation.directional_metrics(confusion_counts)


def low_precision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with Bullish or Bearish precision below 0.5, per model and instrument."""
    confusion_counts = confusion_cells(
        with_day(_load_labelled_predictions(spark, data_dir)), [MODEL, SYMBOL, DAY]
    )
    return (
        evaluation.directional_precision(confusion_counts)
        .filter("low_precision")
        .drop("low_precision")
    )


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's signal count and precision across confidence thresholds."""
    return evaluation.threshold_sweep(
        _load_labelled_predictions(spark, data_dir), [MODEL]
    )


def signal_realised_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the realised returns of high-confidence signals per model and instrument."""
    return evaluation.realised_returns(
        _load_labelled_predictions(spark, data_dir), [MODEL, SYMBOL], THRESHOLD
    )


def backtest_gated_signals(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD,
    horizon: int = HORIZON,
) -> DataFrame:
    """Backtest each model's trades, PnL and drawdown, allowing one open position per instrument."""
    predictions_df, bars_df = (
        read_table(spark, data_dir, name) for name in ("prediction_log", "feature_bars")
    )
    return backtest(predictions_df, bars_df, threshold, horizon)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration curve of predicted confidence versus observed accuracy."""
    return evaluation.calibration_curve(
        _load_labelled_predictions(spark, data_dir), [MODEL]
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the bars that both scored."""
    return evaluation.compare_models_pairwise(
        _load_labelled_predictions(spark, data_dir)
    )


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift of live model inputs from the archived baseline to guide retraining."""
    baseline_df = get_complete_inputs(
        read_table(spark, data_dir, "feature_bars"), DEFAULTS
    )
    live_df = get_complete_inputs(
        deduplicate_feed(read_table(spark, data_dir, "bar_feed")), DEFAULTS
    )
    return compute_input_drift(
        stage(baseline_df, "baseline").rows, live_df, input_names(DEFAULTS.lags)
    )


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.get_current_predictions(
        read_table(spark, data_dir, "prediction_log")
    )


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes_df = signals.outcomes(
        read_table(spark, data_dir, "feature_bars"), DEFAULTS
    )
    return signals.join_predictions_to_outcomes(
        read_table(spark, data_dir, "prediction_log"), outcomes_df
    )
