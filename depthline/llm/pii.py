"""PII detection and redaction using candidate spans and boosted trees, in Spark SQL.

High-recall patterns generate overlapping candidate spans, and boosted trees score each by format
and context. Per-kind thresholds, calibrated on held-out examples, select the spans to redact. Each
document is processed within its own row, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.llm.boosted import BoostedTrees, fit_trees
from depthline.llm.expressions import let, typed_literal, null_to_empty, running
from depthline.llm.pii_candidates import KINDS, find_candidate_spans, span_features
from depthline.sources.workspace import stage

# One of these folds is held out from training to calibrate the thresholds.
CALIBRATION_FOLDS = 4
# Minimum score for selecting a span, and the default threshold for kinds with no examples.
MIN_THRESHOLD = 0.5

_SCORE_STEPS = 100
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees and the per-kind score thresholds that a span must exceed."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_pii(
    annotated: DataFrame, min_precision: float = 0.95, rounds: int = 15, depth: int = 5
) -> PiiModel:
    """Fit a PII model on all rows of `text` and ground-truth `spans` (`kind`, `start`, `end`).

    `pii_examples.generate_examples` produces rows in this format. A candidate is positive if it
    exactly matches a ground-truth span. Each kind's threshold is the lowest at which its held-out
    candidates reach `min_precision`; a kind that never reaches it is not selected by score. Null
    texts and spans are treated as empty. A model with no examples selects only `certain` spans.
    """
    texts = annotated.select(null_to_empty("text").alias("text"), "spans")
    span = F.col("span")

    def matches_candidate(true_span: Column) -> Column:
        return (
            (true_span.kind == span.kind)
            & (true_span.start == span.start)
            & (true_span.end == span.end)
        )

    candidates = texts.withColumn(
        "span", F.explode(find_candidate_spans(F.col("text")))
    )
    examples = candidates.filter(~_is_certain(span)).select(
        span.kind.alias("kind"),
        span_features(span).alias("features"),
        F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
        .cast("int")
        .alias("label"),
        (F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0).alias("held_out"),
    )
    examples = stage(
        examples, "pii-examples", metrics={"n_fitted": F.count_if(~F.col("held_out"))}
    )
    thresholds = dict.fromkeys(KINDS, MIN_THRESHOLD)
    if not examples.metrics["n_fitted"]:
        return PiiModel(BoostedTrees([], depth), thresholds)
    trees = fit_trees(
        examples.rows.filter(~F.col("held_out")), rounds, depth, learning_rate=0.3
    )
    held_out = examples.rows.filter("held_out")
    return PiiModel(
        trees, thresholds | _calibrate_thresholds(held_out, trees, min_precision)
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a `pii_spans` column with the PII detected in the full `text`, sorted by position.

    A span has a `kind`, `start` and exclusive `end` in code points, and a `score`. It is `certain`
    and scores 1 if its format is unambiguous: an email address, an IPv4 address, 16 to 19 digits
    that pass the Luhn check, or an international phone number. These spans are always kept, even if
    they overlap. Others must exceed their kind's threshold and not be nested in a selected span.

    A null or empty text has no spans, and any existing `pii_spans` column is replaced. Rows are
    processed independently, so duplicate rows and null ids are preserved. Empty input returns an
    empty result.
    """
    thresholds = typed_literal(model.thresholds, "map<string, double>")

    def score_span(span: Column) -> Column:
        score = let(span_features(span), model.trees.probability)
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            F.when(_is_certain(span), 1.0).otherwise(score).alias("score"),
            _is_certain(span).alias("certain"),
        )

    def drop_nested(spans: Column, max_ends: Column) -> Column:
        return F.filter(spans, lambda span, i: span.certain | (span.end > max_ends[i]))

    scored = F.transform(find_candidate_spans(null_to_empty("text")), score_span)
    selected = F.filter(
        scored, lambda span: span.certain | (span.score > thresholds[span.kind])
    )
    pii_spans = let(
        _sort_spans(selected),
        lambda s: let(_running_max_end(s), lambda max_ends: drop_nested(s, max_ends)),
    )
    return docs.withColumn("pii_spans", pii_spans)


def redact(text: Column, spans: Column) -> Column:
    """Replace each `find_pii` span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder using the first span's kind. A null text
    stays null.
    """

    # UTF-32 allows constant-time indexing, whereas UTF-8 would be rescanned for every span.
    def replace_spans(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_span(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            preceding_text = slice_text(max_ends[i], span.start)
            return F.when(
                span.start >= max_ends[i], F.concat(preceding_text, placeholder)
            )

        trailing_text = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, redact_span), trailing_text)

    redacted = let(
        F.encode(text, "UTF-32"),
        lambda encoded: let(
            _running_max_end(spans), lambda ends: replace_spans(encoded, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _is_certain(span: Column) -> Column:
    return span.decisive & span.well_formed


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start, breaking ties by descending length and then descending confidence."""

    def with_sort_key(span: Column) -> Column:
        sort_key = F.array(
            span.start, -span.end, -span.certain.cast("int"), -span.score
        )
        return F.struct(sort_key.alias("order"), span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key)).span


def _running_max_end(spans: Column) -> Column:
    """Return the maximum `end` before each span, followed by the overall maximum."""
    return running(spans.end, lambda acc, end: F.greatest(acc, end))


def _calibrate_thresholds(
    held_out: DataFrame, trees: BoostedTrees, min_precision: float
) -> dict[str, float]:
    score_bin = (
        F.ceil(trees.probability(F.col("features")) * _SCORE_STEPS) - 1
    ) / _SCORE_STEPS
    score_window = Window.partitionBy("kind").orderBy(F.desc("floor"))
    meets_precision = F.sum("n_right").over(score_window) >= min_precision * F.sum(
        "n"
    ).over(score_window)
    lowest_passing_bin = F.min(F.when(F.col("precise"), F.col("floor")))
    # Keep the minimum threshold if precision is met even with the lowest-scoring candidates.
    threshold = F.when(lowest_passing_bin == F.min("floor"), MIN_THRESHOLD).otherwise(
        lowest_passing_bin
    )
    bin_stats = (
        held_out.groupBy("kind", score_bin.alias("floor"))
        .agg(F.sum("label").alias("n_right"), F.count("*").alias("n"))
        .filter(F.col("floor") >= MIN_THRESHOLD)
        .withColumn("precise", meets_precision)
    )
    return dict(
        bin_stats.groupBy("kind").agg(F.coalesce(threshold, F.lit(1.0))).collect()
    )
