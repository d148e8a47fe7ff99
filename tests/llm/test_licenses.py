"""Tests for exact matching of license names and fuzzy matching of license notices."""

import random

from depthline.llm.license_templates import LICENSE_NOTICES, Template
from depthline.llm.licenses import scan_licenses
from depthline.llm.queries import license_mentions
from tests.llm.support import (
    alphanumeric_words,
    make_documents,
    sort_rows,
    physical_plan,
    random_text,
    collect_tuples,
    read_shared_table,
)
from tests.support import data_dir

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def find_phrase_positions(text, phrases):
    words = alphanumeric_words(text)
    return sorted(
        (start, label)
        for phrase, label in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    )


def test_license_mentions_match_reference_on_shared_dataset(spark):
    texts = read_shared_table("sf0.01", "documents").set_index("doc_id").text
    rows = license_mentions(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        matches = find_phrase_positions(texts[row.doc_id], PHRASES)
        starts = [start for start, _ in matches] or [None]
        labels = {label for _, label in matches}
        assert (row.n_words, row.n_base) == (
            len(alphanumeric_words(texts[row.doc_id])),
            len(matches),
        )
        assert (row.first_word, row.last_word) == (starts[0], starts[-1])
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(
            row.labels.split(",")
        )


def test_exact_templates_match_reference_on_edge_cases(spark):
    rng = random.Random(3)
    phrases = {"a": "one", "a a": "two", "a b a": "three", "a b a b é": "5"}
    texts = [
        "".join(rng.choices(["a ", "A-", "b\n", "é.", "É "], k=60)) for _ in range(30)
    ]
    rows = [*enumerate([*texts, None, "", random_text(1, 100_000) + " a b a"])]
    rows += [(0, texts[1]), (None, texts[2]), (None, texts[2])]
    templates = [
        Template(label, phrase, exact=True) for phrase, label in phrases.items()
    ]
    scanned_df = scan_licenses(
        make_documents(spark, rows, "words", "matches", "position"), templates
    )
    actual = [
        (r.doc_id, sorted((m.start, m.label) for m in r.matches))
        for r in scanned_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_phrase_positions(text, phrases)) for doc_id, text in rows
    )
    assert "Python" not in physical_plan(scanned_df)


def test_adjacent_alignment_diagonals_are_merged(spark):
    words = alphanumeric_words(LICENSE_NOTICES[0].text)
    texts = [
        [*words[:10], "really", "and", "truly", *words[10:20], *words[21:]],
        words + words,
        words[:14],
        [*words[:15], random_text(1, 40), *words[15:]],
    ]
    scanned_df = scan_licenses(make_documents(spark, enumerate(map(" ".join, texts))))
    n_words = len(words)
    assert collect_tuples(
        scanned_df, "doc_id", "matches.label", "matches.start", "matches.end"
    ) == [
        (0, ["mit"], [0], [n_words + 2]),
        (1, ["mit", "mit"], [0, n_words], [n_words, 2 * n_words]),
        (2, [], [], []),
        (3, [], [], []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).count() == 0
