"""Tests for Wu-Manber search and contamination detection against a brute-force reference."""

import random

import numpy as np
import pytest

from depthline.llm import wu_manber
from depthline.llm.decontamination import find_contamination
from depthline.llm.queries import benchmark_overlap
from depthline.llm.queries_sql import BENCHMARK_OVERLAP
from depthline.operators import joins
from tests.llm.support import (
    alphanumeric_words,
    make_documents,
    sort_rows,
    random_text,
    table,
)
from tests.support import assert_same_rows, data_dir, run_duckdb_sql


def reference_search(text, items, ngram_size):
    words = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        width = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + width]) in ngrams:
                hit_positions |= set(range(pos, pos + width))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


def make_benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
@pytest.mark.parametrize("n_symbols", [0, 4, 3000])
def test_search_finds_every_occurrence(length, n_symbols):
    rng = np.random.default_rng(length)
    patterns = rng.integers(2, size=(40, length))
    symbols = rng.integers(2, size=n_symbols)
    symbols[::97] = -1
    tables, pattern_ids = wu_manber.build_tables(patterns)
    id_by_pattern = dict(zip(map(tuple, patterns), pattern_ids))
    windows = ((pos, tuple(symbols[pos : pos + length])) for pos in range(n_symbols))
    expected = [
        (pos, id_by_pattern[window])
        for pos, window in windows
        if window in id_by_pattern
    ]
    assert sorted(zip(*wu_manber.search(tables, symbols))) == expected


def test_patterns_with_common_suffix_have_few_key_collisions():
    patterns = np.column_stack(
        [np.arange(70_000).reshape(-1, 7), np.full((10_000, 3), 7)]
    )
    tables, pattern_ids = wu_manber.build_tables(patterns)
    assert np.unique(tables.keys, return_counts=True)[1].max() <= 2
    matches = sorted(zip(*wu_manber.search(tables, patterns.ravel())))
    assert matches == list(zip(range(0, patterns.size, 10), pattern_ids))


def test_benchmark_overlap_matches_duckdb(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(
        benchmark_overlap(spark, folder), run_duckdb_sql(BENCHMARK_OVERLAP, folder)
    )


def test_text_is_not_staged_between_passes(spark):
    benchmark_df = make_benchmark(spark, [(n, random_text(n, 12)) for n in range(6)])
    docs_df = make_documents(spark, [(n, random_text(n % 30, 12)) for n in range(300)])
    result_df = find_contamination(docs_df, benchmark_df, pass_bytes=250)
    staged_df = spark.read.parquet(*result_df.inputFiles())
    assert "text" not in staged_df.columns and 0 < staged_df.count() <= 6
    assert result_df.filter("size(item_ids) = 1").count() == 60


@pytest.mark.parametrize(
    "pass_bytes, broadcast_bytes", [(2**20, 2**20), (250, 2**20), (250, 1)]
)
def test_edge_cases_match_reference_in_single_and_multiple_passes(
    spark, monkeypatch, pass_bytes, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(9)

    def generate_text(n_words):
        return "".join(rng.choices(["a ", "B,", "é\n", "É_"], k=n_words))

    items = [(n, generate_text(n)) for n in range(3, 12)]
    items += [
        (20, None),
        (21, "?"),
        (None, "lone"),
        (5, "two words"),
        (30, "two words"),
        items[0],
    ]
    texts = [
        *map(generate_text, range(40)),
        None,
        "two",
        "words",
        "lone",
        random_text(1, 40_000) + " two words",
    ]
    rows = [*enumerate(texts), (None, texts[30]), (None, texts[30])]
    docs_df = make_documents(
        spark, rows, "hit_spans", "item_ids", "text_key", "task", "row", "_salt"
    )
    actual = [
        (
            r.doc_id,
            r.n_words,
            [pos for s in r.hit_spans for pos in range(s.start, s.end)],
            r.item_ids,
        )
        for r in find_contamination(
            docs_df, make_benchmark(spark, items), 5, pass_bytes
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_search(text, items, 5)) for doc_id, text in rows
    )


def test_empty_tables(spark):
    empty_df = make_documents(spark, [])
    benchmark_df = make_benchmark(spark, [(1, "a")])
    assert find_contamination(empty_df, benchmark_df).count() == 0
    assert find_contamination(empty_df, benchmark_df, pass_bytes=10).count() == 0
    row = find_contamination(
        make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    ).first()
    assert (row.n_words, row.hit_spans, row.item_ids) == (2, [], [])
