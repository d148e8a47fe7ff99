"""Toxicity scores from boosted trees over dense features, with isotonic calibration.

Apart from a short seed list, the lexicon is learned from the labels, so it covers the languages in
the labelled data. Training features use out-of-fold lexicon weights to prevent target leakage;
otherwise the trees would overfit to words that occur only in the text being scored.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.llm.batches import make_text_udf
from depthline.llm.boosted import BoostedTrees, fit_trees
from depthline.llm.expressions import let, typed_literal, null_to_empty
from depthline.llm.toxicity_features import Lexicon, dense_features, distinct_terms
from depthline.operators.joins import join_lookup
from depthline.sources.workspace import stage

FOLDS = 10
# Number of folds held out for calibration. The trees are trained on the rest.
CALIBRATION_FOLDS = 3
# A term's toxic rate must exceed the base rate by at least this many standard errors.
MIN_Z_SCORE = 3.0
# Pseudo-count of texts used to shrink a term's toxic rate towards the base rate.
PRIOR_TEXTS = 2.0

_FEATURES_TYPE = pa.list_(pa.float64())


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees, and calibration knots that map the raw score to a probability.

    Each term has one out-of-fold weight per fold, followed by a weight fitted on all folds.
    """

    lexicon: dict[str, list[float]]
    trees: BoostedTrees
    knots: list[tuple[float, float]]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    rounds: int = 30,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on `docs.text` and `labels.toxic` (0 or 1), joined on `doc_id`.

    At most `max_examples` labelled ids are sampled by hash, and the lexicon keeps the `max_terms`
    most significant terms. Null ids and labels are dropped, and null text is treated as empty.
    Texts are deduplicated and labelled toxic if any duplicate is. If the training folds lack either
    class, the model always predicts the fraction of toxic examples, or 0 if there are none.
    """
    labelled = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labelled = labelled.agg(F.max(F.col("toxic").cast("int")).alias("label"))
    sampled = stage(
        labelled.orderBy(F.xxhash64("doc_id")).limit(max_examples), "chosen-labels"
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    examples = (
        join_lookup(texts, sampled, ["doc_id"], "text")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
    )
    examples = stage(examples, "toxicity-examples", metrics=_counts_by_fold())
    n_toxic = examples.metrics["toxic"]
    n_texts = examples.metrics["texts"]
    if not 0 < sum(n_toxic[CALIBRATION_FOLDS:]) < sum(n_texts[CALIBRATION_FOLDS:]):
        base_rate = sum(n_toxic) / (sum(n_texts) or 1)
        return ToxicityModel({}, BoostedTrees([], depth), [(0.0, base_rate)])

    lexicon = _learn_lexicon(examples.rows, n_toxic, n_texts, max_terms)
    features = _extract_features(
        docs.sparkSession, lexicon, F.col("text"), F.col("fold")
    )
    features_df = examples.rows.select("label", "fold", features.alias("features"))
    features_df = stage(features_df, "toxicity-features").rows
    is_held_out = F.col("fold") < CALIBRATION_FOLDS
    trees = fit_trees(
        features_df.filter(~is_held_out), rounds, depth, learning_rate=0.2
    )
    return ToxicityModel(
        lexicon, trees, _fit_isotonic_knots(features_df.filter(is_held_out), trees)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` column with the probability that `text` as a whole is toxic.

    An existing `toxicity` column is replaced. Scoring needs no shuffle and depends only on the text,
    so identical texts get the same score. Null text is scored as empty; empty input returns no rows.
    """
    features = _extract_features(
        docs.sparkSession, model.lexicon, null_to_empty("text"), F.lit(FOLDS)
    )
    raw_score = model.trees.probability(F.col("toxicity"))
    calibrated = let(raw_score, lambda score: _interpolate(score, model.knots))
    return docs.withColumn("toxicity", features).withColumn("toxicity", calibrated)


def _counts_by_fold() -> dict[str, Column]:
    fold_filters = [F.col("fold") == fold for fold in range(FOLDS)]
    return {
        "toxic": F.array(
            *(F.count_if(in_fold & (F.col("label") == 1)) for in_fold in fold_filters)
        ),
        "texts": F.array(*map(F.count_if, fold_filters)),
    }


def _learn_lexicon(
    examples: DataFrame, n_toxic: list[int], n_texts: list[int], max_terms: int
) -> dict[str, list[float]]:
    """Return each selected term's toxicity log odds ratio per variant, or 0 if not significant."""
    base_rate = sum(n_toxic) / sum(n_texts)

    def z_score(toxic: Column, texts: Column) -> Column:
        return F.try_divide(
            toxic - texts * base_rate, F.sqrt(texts * base_rate * (1 - base_rate))
        )

    def term_weight(toxic: Column, texts: Column) -> Column:
        odds = (toxic + PRIOR_TEXTS * base_rate) / (
            texts - toxic + PRIOR_TEXTS * (1 - base_rate)
        )
        is_significant = (toxic > 1) & (z_score(toxic, texts) >= MIN_Z_SCORE)
        return F.when(
            is_significant, F.log(odds * (1 - base_rate) / base_rate)
        ).otherwise(0.0)

    def counts_by_variant(name: str) -> Column:
        total_expr = F.aggregate(
            name, F.lit(0).cast("long"), lambda acc, count: acc + count
        )
        held_out = F.array_append(name, F.lit(0).cast("long"))
        return let(
            total_expr, lambda total: F.transform(held_out, lambda count: total - count)
        )

    terms = make_text_udf(lambda: distinct_terms, pa.list_(pa.string()))(F.col("text"))
    occurrences = examples.select("label", "fold", terms.alias("terms"))
    significant_terms = (
        occurrences.select("label", "fold", F.explode("terms").alias("term"))
        .filter(F.col("term") != "")
        .groupBy("term")
        .agg(*(counts.alias(name) for name, counts in _counts_by_fold().items()))
        .filter(F.array_max("toxic") > 0)
        .withColumns({name: counts_by_variant(name) for name in ("toxic", "texts")})
        .withColumn("weights", F.zip_with("toxic", "texts", term_weight))
        .filter(F.array_max("weights") > 0)
        .orderBy(z_score(F.col("toxic")[FOLDS], F.col("texts")[FOLDS]).desc(), "term")
    )
    return dict(significant_terms.select("term", "weights").limit(max_terms).collect())


def _extract_features(
    spark: SparkSession, lexicon: dict[str, list[float]], text: Column, variant: Column
) -> Column:
    weights = np.array(list(lexicon.values())).reshape(-1, FOLDS + 1)
    lexicon_bc = spark.sparkContext.broadcast((list(lexicon), weights))

    def make_extractor() -> Callable[[pa.Array, pa.Array], pa.Array]:
        local_lexicon = Lexicon(
            pa.array(lexicon_bc.value[0], pa.string()), lexicon_bc.value[1]
        )

        def extract_batch(texts: pa.Array, variants: pa.Array) -> pa.Array:
            columns = list(
                dense_features(texts, variants.to_numpy(), local_lexicon).values()
            )
            return pa.FixedSizeListArray.from_arrays(
                np.column_stack(columns).ravel(), len(columns)
            )

        return extract_batch

    return make_text_udf(make_extractor, _FEATURES_TYPE)(text, variant)


def _fit_isotonic_knots(
    held_out: DataFrame, trees: BoostedTrees
) -> list[tuple[float, float]]:
    """Fit an isotonic curve to the held-out labels, falling back to the identity if it is flat."""
    scored = held_out.select(trees.probability(F.col("features")).alias("raw"), "label")
    model = IsotonicRegression(featuresCol="raw").fit(scored)
    knots = list(
        zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist())
    )
    return knots if knots and knots[0][1] < knots[-1][1] else [(0.0, 0.0), (1.0, 1.0)]


def _interpolate(score: Column, knots: list[tuple[float, float]]) -> Column:
    """Interpolate linearly between the knots, clamping scores outside their range."""
    segments = [
        {"left": left, "width": right - left, "rise": high - low}
        for (left, low), (right, high) in zip(knots, knots[1:])
        if high > low
    ]

    def add_segment(acc: Column, segment: Column) -> Column:
        fraction = F.least(
            F.greatest((score - segment.left) / segment.width, F.lit(0.0)), F.lit(1.0)
        )
        return acc + fraction * segment.rise

    segment_array = typed_literal(
        segments, "array<struct<left: double, width: double, rise: double>>"
    )
    return F.least(
        F.aggregate(segment_array, F.lit(knots[0][1]), add_segment), F.lit(1.0)
    )
