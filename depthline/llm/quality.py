"""Document-level and host-level quality filtering.

Each host's failure rate is shrunk towards the mean across hosts using a fitted beta prior. A few
bad pages therefore do not exclude a small host, while a host that mostly fails is rejected entirely.
Implemented entirely in Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.llm.expressions import (
    WHITESPACE_WORD_PATTERN,
    find_all,
    let,
    null_to_empty,
    expand_struct,
)
from depthline.operators.joins import join_lookup
from depthline.sources.workspace import stage

SYMBOL_PATTERN = r"[#*$%&|<>]"
# A word consisting only of ASCII punctuation, such as a separator in a menu or table.
STANDALONE_PUNCTUATION_PATTERN = r"\p{Punct}(?<!\S\S)\p{Punct}*+(?!\S)"

# The prior's effective sample size is clamped between one and this many documents.
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document word count, document signal percentages and host failure rate."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 50
    max_bare_mark_percent: int = 20
    max_echo_percent: int = 30
    max_host_failure_rate: float = 0.5


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `host`, the `text_signals` and the quality results for each row of `docs`.

    `failed_rules` lists the rules the document fails: `too_short`, `repeated_words`, `symbols`,
    `duplicate_lines`, `bare_marks` or `echoes`. `host_failure_rate` and `host_kept` are the
    host-level results, and `kept` is true if both document and host pass. Values equal to a
    threshold pass.

    Texts are read once and never shuffled. A null text has no words and fails `too_short`.
    Documents with a null host have a null host rate and are checked only against document rules.
    Duplicate rows are counted separately, a null `doc_id` is preserved, other columns are ignored
    and empty input produces empty output.
    """
    input_df = docs.select(
        "doc_id", F.col(host_col).alias("host"), null_to_empty("text").alias("text")
    )
    signals_df = expand_struct(
        input_df, text_signals(F.col("text"), rules.repeat_window)
    ).drop("text")
    checked_df = stage(
        signals_df.withColumn("failed_rules", _failed_rules(rules)), "signals"
    ).rows

    rates_df = host_failure_rates(checked_df).select("host", "host_failure_rate")
    joined_df = join_lookup(
        checked_df,
        stage(rates_df, "host-rates"),
        ["host"],
        "doc_id",
        "left",
        row_bytes=320,
    )
    host_passes = F.coalesce(
        F.col("host_failure_rate") <= rules.max_host_failure_rate, F.lit(True)
    )
    passes_all = host_passes & (F.size("failed_rules") == 0)
    return joined_df.withColumns({"host_kept": host_passes, "kept": passes_all})


def host_failure_rates(checked_df: DataFrame) -> DataFrame:
    """Return `n_docs`, `n_failed` and the posterior mean `host_failure_rate` per non-null `host`."""
    counts_df = (
        checked_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
        )
    )
    mean, strength = estimate_beta_prior(counts_df)
    posterior_mean = (F.col("n_failed") + mean * strength) / (
        F.col("n_docs") + strength
    )
    return counts_df.withColumn("host_failure_rate", posterior_mean)


def estimate_beta_prior(counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the failure rate prior's mean and strength (alpha + beta) by the method of moments.

    The less host rates vary beyond binomial sampling noise, the stronger the prior. Hosts are
    weighted equally, so a host with most of the documents does not dominate the estimate.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    moments = counts_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    mean, variance, mean_inverse_count = (moment or 0.0 for moment in moments)
    excess_variance = variance - mean * (1 - mean) * mean_inverse_count
    max_excess_variance = mean * (1 - mean) * (1 - mean_inverse_count)
    strength = (
        max_excess_variance / excess_variance - 1
        if excess_variance > 1e-9
        else MAX_PRIOR_STRENGTH
    )
    return mean, min(max(strength, 1.0), MAX_PRIOR_STRENGTH)


def text_signals(text: Column, repeat_window: int = 5) -> Column:
    """Return a struct of quality counts for the full text, splitting words on ASCII whitespace.

    `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts words covered by repeated n-grams, including the first occurrence.
    `n_bare_marks` counts words of only ASCII punctuation, and `n_echoes` words equal to the
    previous word.
    """

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
            "n_bare_marks": F.regexp_count(text, F.lit(STANDALONE_PUNCTUATION_PATTERN)),
            "n_echoes": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )
    return let(
        find_all(text, WHITESPACE_WORD_PATTERN),
        lambda w: let(non_blank_lines, lambda lines: compute_counts(w, lines)),
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. It is skipped when all n-gram hashes are distinct.
    """
    n_ngrams = F.size(words) - ngram_size + 1
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram.words == prev_ngram.words) | (ngram.words == next_ngram.words)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda pos, i: F.least(pos - F.get(dup_starts, i - 1), F.lit(ngram_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda pos: F.xxhash64(*get_ngram(pos)))
    ngrams = F.transform(
        starts,
        lambda pos: F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("start")
        ),
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _failed_rules(rules: QualityRules) -> Column:
    def exceeds_percent(count_col: str, max_percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > max_percent * F.col(total_col)

    violations = {
        "too_short": F.col("n_words") < rules.min_words,
        "repeated_words": exceeds_percent(
            "n_repeat_words", rules.max_repeat_percent, "n_words"
        ),
        "symbols": exceeds_percent("n_symbols", rules.max_symbol_percent, "word_chars"),
        "duplicate_lines": exceeds_percent(
            "n_dup_lines", rules.max_duplicate_line_percent, "n_lines"
        ),
        "bare_marks": exceeds_percent(
            "n_bare_marks", rules.max_bare_mark_percent, "n_words"
        ),
        "echoes": exceeds_percent("n_echoes", rules.max_echo_percent, "n_words"),
    }
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in violations.items()))
    )
