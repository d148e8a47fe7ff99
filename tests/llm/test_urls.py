"""Test URL rules against known cases and the language models against a reference implementation."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from depthline.llm.queries import URL_RULES, url_verdicts
from depthline.llm.urls import (
    ALPHABET_SIZE,
    CALIBRATION_FOLDS,
    block_probabilities,
    filter_urls,
)
from tests.llm.support import (
    sort_rows,
    random_text,
    collect_tuples,
    read_shared_table,
    table,
)
from tests.support import data_dir

# Synthetic URLs, each with its expected host, path and matching rule.
CASES = [
    ("http://A.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/"),
    ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
    ("https://example.org/EN/12", "example.org", "/EN/12", "org/"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/"),
    ("https://example.org?to=http://x.com/de/", "example.org", "", None),
    ("ftp://É.com/de/" + "x\n" * 20_000, "É.com", "/de/" + "x\n" * 20_000, "com/de/"),
    ("https://x.com/fr/#a", "x.com", "/fr/", "com/fr/"),
    ("https://x.com:80/fr/", "x.com:80", "/fr/", None),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def make_pages(spark, urls):
    pages_df = table(spark, [(None, url) for url in urls], "page_id long, url string")
    return pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "address"], F.lit("extra"))
    )


def log_likelihood(url, train_urls, order):
    def strip_scheme_and_pad(text):
        return "^" * order + re.sub("^[a-z]+://", "", text) + "$"

    next_char_counts = defaultdict(Counter)
    for text in map(strip_scheme_and_pad, train_urls):
        for i in range(order, len(text)):
            for n in range(order + 1):
                next_char_counts[text[i - n : i]][text[i]] += 1
    text, total = strip_scheme_and_pad(url), 0.0
    for i in range(order, len(text)):
        prob = 1 / ALPHABET_SIZE
        for counts in filter(
            None, (next_char_counts[text[i - n : i]] for n in range(order + 1))
        ):
            prob = (counts[text[i]] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        total += math.log(prob)
    return total / (len(text) - order)


def test_rules_handle_edge_cases_and_duplicates(spark):
    verdicts_df = filter_urls(
        make_pages(spark, [case[0] for case in CASES * 2]), URL_RULES
    )
    assert collect_tuples(verdicts_df, "url", "host", "path", "rule") == sort_rows(
        CASES * 2
    )
    verdicts_by_rule = {rule.host + rule.path: [rule.verdict] for rule in URL_RULES}
    for rule, verdict in collect_tuples(verdicts_df, "rule", "verdict"):
        assert verdict in verdicts_by_rule.get(rule, ["allow", "block"])


def test_language_models_match_reference_and_generalise(spark):
    # Synthetic URLs in two styles; the last ten of each are unlabelled.
    allowed_urls = [
        f"https://{word}.library.test/articles/{word}"
        for word in random_text(1, 60).split()
    ]
    blocked_urls = [
        f"http://{word}-casino.test/win?id={n}"
        for n, word in enumerate(random_text(2, 60).split())
    ]
    labelled = [(url, "allow") for url in allowed_urls[:50]] + [
        (url, "block") for url in blocked_urls[:50]
    ] * 2
    rows = labelled + [(url, None) for url in allowed_urls[50:] + blocked_urls[50:]]
    urls_df = table(spark, rows, "address string, verdict string")
    scores = {
        row.address: row for row in block_probabilities(urls_df, order=3).collect()
    }

    is_train = F.pmod(F.xxhash64("address"), F.lit(CALIBRATION_FOLDS)) != 0
    train_urls = {row.address for row in urls_df.dropna().where(is_train).collect()}
    for url in allowed_urls[48:] + blocked_urls[48:]:
        block_ll, allow_ll = (
            log_likelihood(url, train_urls & set(urls), 3)
            for urls in (blocked_urls, allowed_urls)
        )
        assert scores[url].log_ratio == pytest.approx(block_ll - allow_ll)
        assert (scores[url].block_probability > 0.5) == (url in blocked_urls)


def test_allows_all_urls_without_rules(spark):
    assert collect_tuples(
        filter_urls(make_pages(spark, ["http://a.test/"]), []), "verdict"
    ) == [("allow",)]


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_pages(spark, []), URL_RULES).count() == 0


def test_assigns_verdict_to_every_page_in_shared_dataset(spark):
    verdicts_pdf = url_verdicts(spark, data_dir("sf0.01")).toPandas()
    assert sorted(verdicts_pdf.page_id) == sorted(
        read_shared_table("sf0.01", "pages").page_id
    )
    assert set(verdicts_pdf.verdict[verdicts_pdf.rule.isna()]) == {"allow", "block"}
