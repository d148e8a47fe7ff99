"""Per-instrument direction models, all fitted in one job.

MLlib fits one model at a time, which would take minutes per instrument. Instead, Spark counts each
instrument's bars per class and combination of input quartiles, and decision stumps are boosted on
those counts. The count table covers every bar and has at most 4 ** inputs rows regardless of
history length. The stumps sum to one score per input, quartile and class, so scoring is a lookup.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.config import ModelConfig
from depthline.functions.direction import input_names
from depthline.operators.joins import join_lookup
from depthline.operators.signals import with_prediction
from depthline.schema import CLASSES, PROBABILITY_COLUMNS, SYMBOL, TIME
from depthline.sources.tables import Written, read_parquet
from depthline.sources.workspace import stage

QUARTILES = [0.25, 0.5, 0.75]
MODEL_BYTES_PER_INPUT = 320


def fit_symbol_models(df: DataFrame, config: ModelConfig) -> DataFrame:
    """Fit one model per `symbol`: `inputs`, quartile `edges` and `scores[input][quartile][class]`.

    `df` must contain `target` and all inputs. It is scanned twice, so it should be materialized.
    """
    inputs = input_names(config.lags)
    quartiles = F.array(*(F.percentile_approx(name, QUARTILES) for name in inputs))
    edges = stage(df.groupBy(SYMBOL).agg(quartiles.alias("edges")), "input-quartiles")
    class_counts = F.array(*(F.count_if(F.col("target") == label) for label in CLASSES))

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        scores = _fit_boosted_stumps(np.stack(pdf.cell), np.stack(pdf.sizes), config)
        return pd.DataFrame({SYMBOL: pdf[SYMBOL][:1], "scores": [scores.tolist()]})

    return (
        join_lookup(df, edges, [SYMBOL], TIME, row_bytes=64 * len(inputs))
        .groupBy(SYMBOL, _quartile_bins(inputs).alias("cell"))
        .agg(class_counts.alias("sizes"))
        .groupBy(SYMBOL)
        .applyInPandas(
            fit_group, f"{SYMBOL} string, scores array<array<array<double>>>"
        )
        .join(edges.rows, SYMBOL)
        .withColumn("inputs", F.lit(inputs))
    )


def load_symbol_models(
    spark: SparkSession, path: str, symbol: str | None = None
) -> Written:
    """Load the saved models, optionally filtered to one instrument."""
    models = read_parquet(spark, path)
    if symbol is not None:
        models = models.where(F.col(SYMBOL) == symbol)
    if not (n_models := models.count()):
        raise LookupError(
            f"{path} holds no model" + (f" for {symbol}" if symbol else "")
        )
    return Written(models, n_models, {})


def score_by_symbol(df: DataFrame, models: Written, config: ModelConfig) -> DataFrame:
    """Score each row with its instrument's model, dropping rows that have no model.

    Rows must have all inputs.
    """
    inputs = input_names(config.lags)
    bin_scores = F.zip_with(
        "scores", _quartile_bins(inputs), lambda scores, quartile: scores[quartile]
    )
    margins = F.aggregate(
        bin_scores,
        F.lit([0.0] * len(CLASSES)),
        lambda acc, scores: F.zip_with(acc, scores, lambda x, y: x + y),
    )
    odds = [
        F.exp(F.col("_margins")[i] - F.array_max("_margins"))
        for i in range(len(CLASSES))
    ]
    scored = (
        join_lookup(
            df, models, [SYMBOL], TIME, row_bytes=MODEL_BYTES_PER_INPUT * len(inputs)
        )
        .withColumn("_margins", margins)
        .withColumns(
            {name: value / sum(odds) for name, value in zip(PROBABILITY_COLUMNS, odds)}
        )
    )
    return with_prediction(scored.select(*df.columns, *PROBABILITY_COLUMNS))


def _quartile_bins(inputs: list[str]) -> Column:
    """Return the zero-based quartile index of each input column."""

    def quartile_index(value: Column, edges: Column) -> Column:
        return F.size(F.filter(edges, lambda edge: value > edge))

    return F.zip_with(F.array(*inputs), "edges", quartile_index)


def _fit_boosted_stumps(
    cells: np.ndarray, counts: np.ndarray, config: ModelConfig
) -> np.ndarray:
    """Run class-balanced softmax boosting, adding the best stump for each class in every round."""
    is_above = np.arange(len(QUARTILES) + 1) > np.arange(len(QUARTILES))[:, None]
    split_masks = np.stack([~is_above, is_above])
    # One mask per side of each candidate split on each input, selecting the cells in that leaf.
    leaves = split_masks[:, :, cells.T].reshape(2, -1, len(cells)).astype(np.float32)
    is_valid_split = (
        leaves @ counts.sum(axis=1, dtype=np.float32) >= config.min_leaf_rows
    ).all(axis=0)

    class_ids = np.flatnonzero(counts.any(axis=0))
    weights = (
        counts[:, class_ids]
        / counts[:, class_ids].sum(axis=0)
        * counts.sum()
        / len(class_ids)
    )
    scores = np.zeros((cells.shape[1], len(QUARTILES) + 1, len(CLASSES)))
    scores[0] = np.where(counts.any(axis=0), 0.0, -np.inf)
    margins = np.zeros_like(weights)
    for _ in range(config.n_estimators if is_valid_split.any() else 0):
        probs = np.exp(margins - margins.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        expected = probs * weights.sum(axis=1, keepdims=True)
        residuals = leaves @ (weights - expected).astype(np.float32)
        leaf_values = residuals / (
            leaves @ (expected * (1 - probs)).astype(np.float32) + 1
        )
        gains = np.where(
            is_valid_split[:, None], (residuals * leaf_values).sum(axis=0), -1
        )
        for k, split in enumerate(gains.argmax(axis=0)):
            edge_index, input_index = divmod(split, cells.shape[1])
            update = (
                config.learning_rate
                * leaf_values[:, split, k]
                @ split_masks[:, edge_index]
            )
            scores[input_index, :, class_ids[k]] += update
            margins[:, k] += update[cells[:, input_index]]
    return scores
