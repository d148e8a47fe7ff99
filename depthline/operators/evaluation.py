"""Evaluation metrics for direction predictions, from rows with a `target` and a `prediction`.

Each report runs one aggregation to get a few counts per key, then derives its metrics from those
counts. Metrics with a zero denominator are reported as 0.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.direction import gated_signal
from depthline.functions.numeric import BPS_PER_UNIT, divide_or_zero
from depthline.operators.signals import MODEL
from depthline.schema import (
    BAR_KEY,
    BEARISH,
    BULLISH,
    CLASS_NAMES,
    CLASSES,
    DIRECTIONS,
    NEUTRAL,
)

# A direction whose precision is below this is wrong more often than right.
PRECISION_FLOOR = 0.5

METRICS = ("precision", "recall", "f1")
ENTRY_TYPE = (
    "struct<entry string, precision double, recall double, f1 double, support long>"
)


def confusion_cells(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build a confusion matrix per key; `cells[i][j]` counts class i predicted as class j."""
    matrix_rows = [
        F.array(
            *(
                F.expr(f"count_if(target = {target} and prediction = {p})")
                for p in CLASSES
            )
        )
        for target in CLASSES
    ]
    return predictions.groupBy(*keys).agg(F.array(*matrix_rows).alias("cells"))


def confusion_table(confusion_df: DataFrame, count_col: str) -> DataFrame:
    """Explode `confusion_cells` to nine rows per key, including zeros, with target `support`."""
    labels = F.lit(list(CLASSES))
    return (
        confusion_df.select("*", F.posexplode("cells").alias("target", "row"))
        .select("*", F.posexplode("row").alias("prediction", count_col))
        .withColumns({name: F.get(labels, name) for name in ("target", "prediction")})
        .withColumn("support", _sum_over_classes("row[{i}]"))
        .drop("cells", "row")
    )


def class_report(confusion_df: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro/weighted averages and accuracy."""

    def average_metrics(
        entry_name: str, weight_sql: str, total_weight: Column | int
    ) -> Column:
        sums = [
            _sum_over_classes(f"classes[{{i}}].{name} * {weight_sql}")
            for name in METRICS
        ]
        means = [divide_or_zero(total, F.lit(total_weight)) for total in sums]
        return F.struct(F.lit(entry_name), *means, "n_scores").cast(ENTRY_TYPE)

    entries = [
        *(
            F.col("classes")[i].dropFields("n_predicted", "n_correct").cast(ENTRY_TYPE)
            for i in range(len(CLASSES))
        ),
        average_metrics("macro avg", "1", len(CLASSES)),
        average_metrics("weighted avg", "classes[{i}].support", F.col("n_scores")),
    ]
    return _with_metrics(confusion_df).select(
        *_key_columns(confusion_df), F.inline(F.array(*entries)), "accuracy"
    )


def directional_metrics(confusion_df: DataFrame) -> DataFrame:
    """Return one row per key of Bullish and Bearish metrics, which measure trade-entry quality."""
    metrics = [
        _class_metrics(label)[name].alias(f"{name}_{CLASS_NAMES[label].lower()}")
        for name in METRICS
        for label in (BULLISH, BEARISH)
    ]
    return _with_metrics(confusion_df).select(
        *_key_columns(confusion_df), "n_scores", *metrics, "accuracy"
    )


def directional_precision(
    confusion_df: DataFrame, min_precision: float = PRECISION_FLOOR
) -> DataFrame:
    """Return Bearish and Bullish precision per key, flagging any strictly below `min_precision`."""
    return (
        _with_metrics(confusion_df)
        .select(
            *_key_columns(confusion_df),
            F.inline(F.array(*map(_class_metrics, DIRECTIONS))),
        )
        .select(
            *_key_columns(confusion_df),
            "class_name",
            "n_predicted",
            "n_correct",
            "precision",
        )
        .withColumn("low_precision", F.col("precision") < min_precision)
    )


def threshold_sweep(
    predictions: DataFrame,
    keys: Sequence[str],
    thresholds_pct: Iterable[int] = range(35, 100, 5),
) -> DataFrame:
    """Compute signal counts, precision and recall per direction at each confidence threshold."""
    thresholds_pct = sorted(thresholds_pct)
    n_thresholds_met = sum(
        (F.col("confidence") >= pct / 100).cast("int") for pct in thresholds_pct
    )
    counts = predictions.groupBy(
        *keys, "target", "prediction", n_thresholds_met.alias("n_gates")
    ).count()

    is_actual = F.col("target") == F.col("direction")
    is_signal = (F.col("prediction") == F.col("direction")) & (
        F.col("n_gates") > F.col("gate")
    )
    n_signals = _count_where(is_signal)
    n_correct = _count_where(is_signal & is_actual)
    return (
        counts.select(
            "*", F.posexplode(F.lit(thresholds_pct)).alias("gate", "threshold_pct")
        )
        .withColumn("direction", F.explode(F.lit(list(DIRECTIONS))))
        .groupBy(*keys, "threshold_pct", "direction")
        .agg(
            n_signals.alias("n_signals"),
            n_correct.alias("n_correct"),
            divide_or_zero(n_correct, n_signals).alias("precision"),
            divide_or_zero(n_correct, _count_where(is_actual)).alias("recall"),
        )
    )


def calibration_curve(
    predictions: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute mean confidence and hit rate per predicted class and confidence bin."""
    scaled = F.greatest(
        F.least(F.col("confidence") * n_bins, F.lit(n_bins - 1)), F.lit(0)
    )
    confidence_bin = F.floor(scaled).cast("int").alias("confidence_bin")
    return predictions.groupBy(*keys, "prediction", confidence_bin).agg(
        F.count("*").alias("n_scores"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("prediction") == F.col("target")).cast("int")).alias("hit_rate"),
    )


def realised_returns(
    predictions: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Aggregate the hypothetical returns, in basis points, of confident Bullish/Bearish signals."""
    signal = F.col("signal")
    gain_bps = signal * F.col("future_return") * BPS_PER_UNIT + 0.0
    return (
        predictions.withColumn("signal", gated_signal(threshold))
        .filter(signal != NEUTRAL)
        .groupBy(*keys, "signal")
        .agg(
            F.count("*").alias("n_signals"),
            F.count_if(F.col("target") == signal).alias("n_correct"),
            F.count_if(F.col("target") == -signal).alias("n_opposite"),
            F.avg(gain_bps).alias("mean_gain_bps"),
            F.min(gain_bps).alias("worst_gain_bps"),
        )
    )


def compare_models_pairwise(predictions: DataFrame) -> DataFrame:
    """Count agreements and wins for each pair of models over the bars that both scored.

    Assumes at most one prediction per model and bar. Bars are pre-aggregated by their votes and
    target, so model pairs are generated once per distinct combination rather than once per bar.
    """
    votes = F.sort_array(F.collect_list(F.struct(MODEL, "prediction"))).alias("votes")
    pattern_counts = (
        predictions.groupBy(*BAR_KEY, "target")
        .agg(votes)
        .groupBy("votes", "target")
        .count()
    )
    remaining_votes = F.slice("votes", F.col("index") + 2, F.size("votes"))
    pairs = pattern_counts.select(
        "*", F.posexplode("votes").alias("index", "a")
    ).withColumn("b", F.explode(remaining_votes))

    a, b = F.col("a"), F.col("b")
    a_correct, b_correct = (vote["prediction"] == F.col("target") for vote in (a, b))
    return pairs.groupBy(a[MODEL].alias("model_a"), b[MODEL].alias("model_b")).agg(
        F.sum("count").alias("n_bars"),
        _count_where(a["prediction"] == b["prediction"]).alias("n_agree"),
        _count_where(a_correct & b_correct).alias("n_both_right"),
        _count_where(a_correct & ~b_correct).alias("n_only_a_right"),
        _count_where(~a_correct & b_correct).alias("n_only_b_right"),
    )


def _with_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add `classes` (an array of per-class counts and metrics), `n_scores` and `accuracy`."""

    def build_metrics_struct(index: int, class_name: str) -> Column:
        true_positives = F.expr(f"cells[{index}][{index}]")
        n_predicted = _sum_over_classes(f"cells[{{i}}][{index}]")
        support = _sum_over_classes(f"cells[{index}][{{i}}]")
        return F.struct(
            F.lit(class_name).alias("class_name"),
            n_predicted.alias("n_predicted"),
            true_positives.alias("n_correct"),
            divide_or_zero(true_positives, n_predicted).alias("precision"),
            divide_or_zero(true_positives, support).alias("recall"),
            divide_or_zero(2 * true_positives, n_predicted + support).alias("f1"),
            support.alias("support"),
        )

    classes = F.array(
        *(
            build_metrics_struct(i, CLASS_NAMES[label])
            for i, label in enumerate(CLASSES)
        )
    )
    n_correct = _sum_over_classes("classes[{i}].n_correct")
    n_scores = _sum_over_classes("classes[{i}].support")
    totals = {"n_scores": n_scores, "accuracy": divide_or_zero(n_correct, n_scores)}
    return confusion_df.withColumn("classes", classes).withColumns(totals)


def _class_metrics(label: int) -> Column:
    return F.col("classes")[CLASSES.index(label)]


def _key_columns(confusion_df: DataFrame) -> list[str]:
    return [name for name in confusion_df.columns if name != "cells"]


def _sum_over_classes(sql_template: str) -> Column:
    """Sum a SQL expression over all classes, substituting each class index for `{i}`."""
    return F.expr(" + ".join(sql_template.format(i=i) for i in range(len(CLASSES))))


def _count_where(condition: Column) -> Column:
    """Sum the `count` column over the pre-aggregated rows that match `condition`."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
