"""Test quality metrics against a reference implementation and host verdicts against known cases."""

import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest

from depthline.llm.quality import estimate_beta_prior, evaluate_quality
from depthline.llm.queries import quality_verdicts
from depthline.llm.queries_sql import QUALITY_VERDICTS
from tests.llm.support import (
    make_documents,
    sort_rows,
    random_text,
    collect_tuples,
    table,
)
from tests.support import assert_same_rows, data_dir, run_duckdb_sql

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNT_COLUMNS += ("n_bare_marks", "n_echoes")


def reference_counts(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(not word.strip(string.punctuation) for word in words),
        sum(word == next_word for word, next_word in pairwise(words)),
    )


def test_quality_verdicts_match_duckdb_on_shared_dataset(spark):
    input_dir = data_dir("sf0.01")
    assert_same_rows(
        quality_verdicts(spark, input_dir), run_duckdb_sql(QUALITY_VERDICTS, input_dir)
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(7)
    fragments = ["a ", "a ", "a\n", "A ", "😀#\x0b", "\n", "\xa0 ", "| ", "-", " "]
    texts = ["".join(rng.choices(fragments, k=3 * n)) for n in range(60)]
    texts += [
        None,
        "a " * 5,
        "a " * 6,
        random_text(1, 60_000) + "\n" + random_text(1, 7),
        "x " * 60_000,
    ]
    rows = [*enumerate(texts), (None, texts[9]), (None, texts[9])]
    quality_df = evaluate_quality(
        make_documents(spark, rows, "host", "n_words", "kept")
    )
    expected = sort_rows(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )
    assert collect_tuples(quality_df, "doc_id", *COUNT_COLUMNS) == expected


def test_punctuation_and_repeated_word_rules_fail_only_above_thresholds(spark):
    words = random_text(1, 40).split()
    cases = [
        (" - ".join(words), ["bare_marks"]),
        (" ".join(words[:8]) + " - ...", []),
        (" ".join(f"{word} {word}" for word in words), ["echoes"]),
        (" ".join(sorted(words[:7] + words[:3])), []),
    ]
    quality_df = evaluate_quality(
        make_documents(spark, enumerate(text for text, _ in cases))
    )
    assert collect_tuples(quality_df, "doc_id", "failed_rules") == list(
        enumerate(rules for _, rules in cases)
    )


def test_host_is_rejected_only_with_sufficient_evidence(spark):
    host_counts = {f"fine{n}": (n % 3 + 1, 20) for n in range(20)}
    host_counts |= {"spam": (45, 50), "small": (2, 3), None: (9, 10)}
    rows = [
        (n, "short" if n < n_failed else random_text(n, 10), None, host)
        for host, (n_failed, n_docs) in host_counts.items()
        for n in range(n_docs)
    ]
    quality_df = evaluate_quality(make_documents(spark, rows))
    kept_counts = Counter(row.host for row in quality_df.filter("kept").collect())
    assert (
        kept_counts["spam"],
        kept_counts["small"],
        kept_counts[None],
        kept_counts["fine0"],
    ) == (0, 1, 1, 19)


def test_prior_estimate_recovers_known_beta_parameters(spark):
    rng = random.Random(1)
    doc_counts = [rng.randint(1, 60) for _ in range(4000)]
    host_counts = [
        (n, rng.binomialvariate(n, rng.betavariate(2, 8))) for n in doc_counts
    ]
    prior = estimate_beta_prior(table(spark, host_counts, "n_docs long, n_failed long"))
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents(spark, [])).count() == 0
