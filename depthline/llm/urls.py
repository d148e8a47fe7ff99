"""Rule-based URL filtering that falls back to character language models when no rule matches.

Allowed and blocked URLs each get a variable-order Markov model with Witten-Bell smoothing. A URL
is scored by the mean log-likelihood ratio per character, calibrated on held-out labelled URLs.
Implemented entirely in Spark SQL.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.llm.expressions import ascii_lower, typed_literal, null_to_empty
from depthline.operators.joins import join_lookup
from depthline.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"

# Printable ASCII without uppercase, one placeholder for all other characters, and the end marker.
ALPHABET_SIZE = 70
# One in this many labelled URLs is held out from training to calibrate the score.
CALIBRATION_FOLDS = 5

_START, _END = "\x02", "\x03"
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, with a `path` prefix."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 4,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, `rule`, scores and `verdict` for each input row.

    `rule` is the host and path of the longest matching rule, with ties broken by input order. Rule
    verdicts are final and serve as training labels for `block_probabilities`. A URL that matches
    no rule is blocked if its `block_probability` exceeds `block_threshold`.

    A null URL, or one without `://`, has an empty host and path and is classified by the models.
    Duplicate rows and null `page_id` values are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must say {ALLOW} or {BLOCK}, not {sorted(unknown)}")
    url = null_to_empty("url")
    parsed = pages.select(
        "page_id",
        "url",
        url.alias("address"),
        url_host(url).alias("host"),
        F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    with_rule = parsed.withColumn(
        "fitting", _match_longest_rule(rules, F.col("host"), F.col("path"))
    )
    scores = block_probabilities(with_rule.select("address", "fitting.verdict"), order)
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    return with_rule.join(scores, "address", "left").select(
        "page_id",
        "url",
        "host",
        "path",
        F.concat("fitting.host", "fitting.path").alias("rule"),
        F.coalesce("fitting.verdict", model_verdict).alias("verdict"),
        "log_ratio",
        "block_probability",
    )


def url_host(url: Column) -> Column:
    """Extract the text between the first `://` and the path, query or fragment, lowercasing A-Z."""
    return ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1))


def block_probabilities(urls: DataFrame, order: int = 4) -> DataFrame:
    """Compute `log_ratio` and `block_probability` for each distinct `address`.

    The models are fitted on addresses with a non-null `verdict`, using contexts of up to `order`
    characters. Addresses are deduplicated and labelled as blocked if their verdicts conflict. If
    either class is missing from the input, the probability is 0.
    """
    deduplicated = urls.groupBy("address").agg(F.max("verdict").alias("verdict"))
    is_held_out = F.pmod(F.xxhash64("address"), F.lit(CALIBRATION_FOLDS)) == 0
    addresses = stage(
        deduplicated.withColumn("held_out", is_held_out), "addresses"
    ).rows

    # Use a hash as the join key so that a very long address is not copied into every n-gram row.
    keyed = addresses.withColumn("key", F.unhex(F.md5("address")))
    ngrams = keyed.select(
        "key", "verdict", "held_out", F.explode(_char_ngrams(order)).alias("gram")
    )
    ratios = stage(_ngram_log_ratios(ngrams, order), "gram-ratios")
    by_address = join_lookup(ngrams, ratios, ["gram"], "key", row_bytes=64).groupBy(
        "key"
    )
    scored = keyed.join(by_address.agg(F.avg("log_ratio").alias("log_ratio")), "key")
    scored = stage(scored.drop("key"), "address-ratios").rows
    return scored.select(
        "address",
        "log_ratio",
        _calibrated_probability(scored).alias("block_probability"),
    )


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def matches(rule: Column) -> Column:
        in_domain = (host == rule.host) | host.endswith(F.concat(F.lit("."), rule.host))
        return in_domain & path.startswith(rule.path)

    ranked = [
        rule._asdict() for rule in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    rule_array = typed_literal(
        ranked, "array<struct<verdict: string, host: string, path: string>>"
    )
    return F.get(F.filter(rule_array, matches), 0)


def _char_ngrams(order: int) -> Column:
    """Strip the scheme from `address` and split it into padded n-grams of length `order + 1`."""
    without_scheme = F.regexp_replace(ascii_lower(F.col("address")), r"^[a-z]+://", "")
    normalized = F.regexp_replace(without_scheme, r"[^\x21-\x7E]", " ")
    padded = F.concat(F.lit(_START * order), normalized, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"), 1)


def _ngram_log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of the last character of each `gram`."""
    verdicts = (BLOCK, ALLOW)
    train_counts = {
        v: F.count_if((F.col("verdict") == v) & ~F.col("held_out")) for v in verdicts
    }
    counts = ngrams.groupBy("gram").agg(
        *(count.alias(v) for v, count in train_counts.items())
    )
    suffixes = F.array(*(F.right("gram", F.lit(n + 1)) for n in range(order + 1)))
    levels = stage(counts, "gram-counts").rows.withColumn("suffix", F.explode(suffixes))

    # Each context has at most `ALPHABET_SIZE` continuations, so the window partitions are small.
    context_window = Window.partitionBy(F.left("suffix", F.length("suffix") - 1))

    def context_stats(verdict: str) -> Column:
        return F.struct(
            F.col(verdict).alias("seen"),
            F.sum(verdict).over(context_window).alias("total"),
            F.count_if(F.col(verdict) > 0).over(context_window).alias("kinds"),
        ).alias(verdict)

    def apply_smoothing(lower_order: Column, level: Column) -> Column:
        smoothed = F.try_divide(
            level.seen + level.kinds * lower_order, level.total + level.kinds
        )
        return F.coalesce(smoothed, lower_order)

    def likelihood(verdict: str) -> Column:
        return F.aggregate(
            F.col("levels")[verdict], F.lit(1 / ALPHABET_SIZE), apply_smoothing
        )

    by_suffix = levels.groupBy("suffix").agg(*(F.sum(v).alias(v) for v in verdicts))
    model = stage(
        by_suffix.select("suffix", *map(context_stats, verdicts)), "markov-models"
    )
    level = F.struct(F.length("suffix").alias("length"), *verdicts)
    return (
        join_lookup(levels.select("gram", "suffix"), model, ["suffix"], "gram")
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list(level)).alias("levels"))
        .select("gram", F.log(likelihood(BLOCK) / likelihood(ALLOW)).alias("log_ratio"))
    )


def _calibrated_probability(scored: DataFrame) -> Column:
    """Return the block probability given `log_ratio`, assuming equal-variance Gaussian classes.

    If the held-out set lacks a class or contradicts the models, the raw ratio is used as the logit.
    """
    ratio = F.when(F.col("held_out"), F.col("log_ratio"))
    class_stats = scored.groupBy("verdict").agg(
        F.count(ratio), F.avg(ratio), F.var_pop(ratio)
    )
    moments = {verdict: stats for verdict, *stats in class_stats.collect()}
    if not {ALLOW, BLOCK} <= moments.keys():
        return F.lit(0.0)
    n_allow, mean_allow, var_allow = moments[ALLOW]
    n_block, mean_block, var_block = moments[BLOCK]
    slope, intercept = 1.0, 0.0
    if n_allow and n_block and mean_block > mean_allow:
        variance = (n_allow * var_allow + n_block * var_block) / (n_allow + n_block)
        slope = (mean_block - mean_allow) / max(variance, _MIN_VARIANCE)
        intercept = math.log(n_block / n_allow) - slope * (mean_block + mean_allow) / 2
    return 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))
