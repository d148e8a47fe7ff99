"""Derive predictions and trade signals from logged class probabilities, and join their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.config import ModelConfig
from depthline.functions.clock import format_iso_time
from depthline.functions.direction import (
    class_name,
    confidence,
    gated_signal,
    predicted_class,
)
from depthline.functions.numeric import finite_column
from depthline.operators.cleaning import deduplicate_by_key
from depthline.operators.dataset import with_target
from depthline.schema import BAR_KEY, PROBABILITY_COLUMNS, TIME

MODEL = "model_name"
SCORE_KEY = (MODEL, *BAR_KEY)


def with_prediction(scores: DataFrame) -> DataFrame:
    """Add `prediction` and `confidence` to rows with class probabilities."""
    return scores.withColumns(
        {"prediction": predicted_class(), "confidence": confidence()}
    )


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the score with the highest `score_id` for each model and bar."""
    return deduplicate_by_key(score_log, SCORE_KEY, F.desc("score_id"))


def get_current_predictions(score_log: DataFrame) -> DataFrame:
    """Return the prediction from the latest score for each model and bar.

    A latest score without probabilities indicates a failed call. It is dropped, with no fallback
    to an older score.
    """
    probabilities = {name: finite_column(name) for name in PROBABILITY_COLUMNS}
    scores = get_latest_scores(score_log).withColumns(probabilities)
    return with_prediction(scores).filter(F.col("confidence").isNotNull())


def format_predictions(predictions: DataFrame, threshold: float) -> DataFrame:
    """Format predictions for display. Low confidence only sets `above_threshold` to false."""
    return predictions.select(
        *SCORE_KEY,
        format_iso_time(TIME).alias("iso_time"),
        "prediction",
        class_name(F.col("prediction")).alias("prediction_name"),
        "confidence",
        (F.col("confidence") >= threshold).alias("above_threshold"),
    )


def build_trade_signals(predictions: DataFrame, threshold: float) -> DataFrame:
    """Apply the confidence threshold; `suppressed` flags predictions downgraded to Neutral."""
    signal = gated_signal(threshold)
    suppressed = signal != F.col("prediction")
    return predictions.select(
        *SCORE_KEY, signal.alias("signal"), suppressed.alias("suppressed")
    )


def outcomes(bars: DataFrame, config: ModelConfig) -> DataFrame:
    """Return `future_return` and `target` for every bar with a known outcome."""
    labelled = with_target(bars, config).filter(F.col("future_return").isNotNull())
    return labelled.select(*BAR_KEY, "future_return", "target")


def join_predictions_to_outcomes(
    score_log: DataFrame, known_outcomes: DataFrame
) -> DataFrame:
    """Inner-join the current predictions to their known outcomes on the bar key."""
    return get_current_predictions(score_log).join(known_outcomes, list(BAR_KEY))
