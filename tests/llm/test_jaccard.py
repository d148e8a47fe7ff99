"""Tests that the grouped prefix join yields the same clusters as an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from depthline.llm import jaccard
from depthline.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from depthline.llm.queries import duplicate_components
from depthline.llm.queries_sql import DUPLICATE_COMPONENTS
from tests.llm.support import (
    make_documents,
    sort_rows,
    random_text,
    collect_tuples,
    spaced_words,
)
from tests.support import assert_same_rows, data_dir, run_duckdb_sql

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force_components(texts, shingle_size, threshold_pct):
    shingle_sets = [
        {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(spaced_words, texts)
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and labels[i] != labels[j]
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return sort_rows(zip(range(len(texts)), map(len, shingle_sets), labels))


def generate_near_duplicates(seed, vocabulary):
    """Generate texts by lightly editing earlier ones, so many pairs fall near the threshold."""
    rng = random.Random(seed)
    texts = [
        rng.choices(vocabulary, k=length)
        for length in (1, 2, 3, 4, 9, 15, 25, 40, 60, 90)
    ]
    for _ in range(400):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "width, percent, n_words", [(4, 85, 3000), (5, 80, 4), (1, 70, 40)]
)
def test_clusters_match_brute_force_near_threshold(spark, width, percent, n_words):
    texts = generate_near_duplicates(width, random_text(0, n_words).split())
    clusters_df = cluster_near_duplicates(
        make_documents(spark, enumerate(texts)), width, percent
    )
    assert collect_tuples(clusters_df, *RESULT_COLUMNS) == brute_force_components(
        texts, width, percent
    )


def test_duplicate_components_match_duckdb(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(
        duplicate_components(spark, folder),
        run_duckdb_sql(DUPLICATE_COMPONENTS, folder),
    )


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    long_text = random_text(1, 50_000)
    words = random_text(2, 24).split()
    cases = [
        (1, None, 0, 1),
        (2, " \n", 0, 2),
        (3, "Two words", 1, 3),
        (4, "two\tWORDS", 1, 3),
        (4, "two\tWORDS", 1, 3),
        (None, "two words", 1, 3),
        (None, "É", 1, None),
        (4, "é", 1, 4),
        (5, long_text, 49_997, 5),
        (6, long_text + " more", 49_998, 5),
        (7, " ".join(words[:20]), 17, 7),
        (8, " ".join(words[:23]), 20, 7),
    ]
    docs_df = make_documents(
        spark, [case[:2] for case in cases], "size", "set_key", "component_id"
    )
    expected = sort_rows((doc_id, *rest) for doc_id, _, *rest in cases)
    assert (
        collect_tuples(cluster_near_duplicates(docs_df, 4, 85), *RESULT_COLUMNS)
        == expected
    )


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    original_verify, pair_counts = jaccard._verify, []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    words = random_text(1, 200).split()
    texts = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(1000)
    ]
    clusters_df = cluster_near_duplicates(make_documents(spark, enumerate(texts)))
    assert set(collect_tuples(clusters_df, "component_id")) == {(0,)}
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_one_row_per_cluster(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    expected_rows = [
        (2, text + " end"),
        (7, other_text),
        (8, None),
        (9, None),
        (2, "else"),
        (None, "alone"),
    ]
    duplicate_rows = [(3, text), (None, text), (7, other_text), (7, other_text)]
    docs_df = make_documents(
        spark, expected_rows + duplicate_rows, "row", "stays", "columns", "a.b"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sort_rows(expected_rows)


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
