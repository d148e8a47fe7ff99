"""Test each code path of chunked windows, quantiles and joins against reference implementations."""

from fractions import Fraction
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from depthline.operators import joins, quantiles
from depthline.operators.episodes import find_state_runs
from depthline.operators.series import (
    CHUNK,
    estimate_chunk_boundaries,
    get_latest_bars,
    with_chunk_id,
    with_offsets,
)
from depthline.sources.workspace import stage
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    max_partition_fraction,
    collect_records,
)

SCHEMA = "symbol string, system_time timestamp, value int"

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)
gaps_and_values = st.lists(
    st.tuples(st.sampled_from([1, 1, 700, 1440, 9000]), st.none() | st.integers(0, 1)),
    min_size=1,
    max_size=40,
)


def make_series(spark, steps):
    """Build a time series from (gap in minutes, value) pairs.

    Symbol "A" contains every point, and symbol "a" contains every other point.
    """
    gaps, values = zip(*steps)
    points = list(zip(map(at, accumulate(gaps)), values))
    rows = [("A", *point) for point in points] + [
        ("a", *point) for point in points[::2]
    ]
    return spark.createDataFrame(rows[::-1], SCHEMA)


@few_examples
@given(steps=gaps_and_values, back=st.integers(1, 12), ahead=st.integers(1, 12))
def test_offsets_match_unchunked_window(spark, steps, back, ahead):
    df = make_series(spark, steps).withColumn("id", F.unix_seconds("system_time"))
    symbol_window = Window.partitionBy("symbol").orderBy("system_time")
    expected = df.select(
        "*",
        F.lag("id", back).over(symbol_window).alias(f"id_lag_{back}"),
        F.lag("value").over(symbol_window).alias("value_lag_1"),
        F.lead("id", ahead).over(symbol_window).alias(f"id_lead_{ahead}"),
    )
    actual = with_offsets(df, {"id": [back], "value": [1]}, {"id": [ahead]})
    assert_same_rows(actual.drop("utc_day"), expected)


@pytest.mark.parametrize(
    "back, ahead", [(30, 0), (0, 30), (24, 25), (100, 1), (1, 100)]
)
def test_large_offsets_span_dense_and_sparse_days(spark, back, ahead):
    hourly, daily = [(60, 0)] * 130, [(1440, 0)] * 28
    df = make_series(spark, hourly + daily + [(1, 0)] * 300 + daily + hourly)
    df = df.withColumn("id", F.unix_seconds("system_time"))
    lags, leads = ([k] if k else [] for k in (back, ahead))
    symbol_window = Window.partitionBy("symbol").orderBy("system_time")
    expected = df.select(
        "*",
        *(F.lag("id", k).over(symbol_window).alias(f"id_lag_{k}") for k in lags),
        *(F.lead("id", k).over(symbol_window).alias(f"id_lead_{k}") for k in leads),
    )
    assert_same_rows(
        with_offsets(df, {"id": lags}, {"id": leads}).drop("utc_day"), expected
    )


@few_examples
@given(steps=gaps_and_values)
def test_state_runs_match_sequential_scan(spark, steps):
    runs_df = find_state_runs(make_series(spark, steps), "value", {}).filter(
        "symbol = 'A'"
    )
    expected = [
        (value, len(list(run))) for value, run in groupby(value for _, value in steps)
    ]
    rows = collect_records(runs_df, "start_time")
    assert [(row["value"], row["n_bars"]) for row in rows] == expected
    assert [row["is_open"] for row in rows] == [False] * (len(expected) - 1) + [True]


@pytest.mark.parametrize("n_bars", [3, 1500])
def test_latest_bars_below_and_above_pushdown_limit(spark, n_bars):
    df = make_series(spark, [(1, 0)] * 4000).filter("symbol = 'A'")
    expected = [at(minute) for minute in range(4001 - n_bars, 4001)]
    assert collect_column(get_latest_bars(df, n_bars), "system_time") == expected


def test_skewed_data_is_split_into_balanced_chunks(spark):
    sort_key = F.when(F.col("id") < 6000, F.col("id")).otherwise(F.col("id") * 10**9)
    df = spark.range(9000)
    sizes = (
        with_chunk_id(df, sort_key, estimate_chunk_boundaries(df, sort_key, 30))
        .groupBy(CHUNK)
        .count()
    )
    assert max(row["count"] for row in sizes.collect()) <= 1.6 * 9000 / 30


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "pooled"])
@pytest.mark.parametrize("sort_limit", [10, 10**6], ids=["narrowed", "sorted at once"])
def test_exact_quantiles_match_numpy(spark, monkeypatch, keys, sort_limit):
    monkeypatch.setattr(quantiles, "SORT_LIMIT", sort_limit)
    rng = np.random.default_rng(0)
    groups = {
        "clustered": np.r_[1 + rng.random(3000) * 1e-6, -1e3, 1e3],
        "tied": rng.integers(-1, 2, 900) * 1.0,
        "single": np.array([7.0]),
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    df = spark.createDataFrame([*rows, ("blank", None)], "key string, x double")
    probs = [
        Fraction(0),
        Fraction(1, 5),
        Fraction(1, 2),
        Fraction(99, 100),
        Fraction(1),
    ]

    result = quantiles.compute_exact_quantiles(df, keys, "x", probs).collect()
    actual = {row.key if keys else None: row.quantiles for row in result}
    groups = groups if keys else {None: np.concatenate(list(groups.values()))}
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        expected = np.quantile(values, [float(prob) for prob in probs])
        np.testing.assert_allclose(actual[key], expected, rtol=1e-14)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_is_salted_when_lookup_exceeds_broadcast_threshold(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    skewed_df = spark.range(600).withColumn(
        "key", F.greatest(F.col("id") % 90, F.lit(50))
    )
    lookup = stage(
        spark.range(70).selectExpr("id as key", "id * id as square"), "lookup"
    )
    joined_df = joins.join_lookup(skewed_df, lookup, ["key"], "id", how)
    assert_same_rows(joined_df, skewed_df.join(lookup.rows, "key", how))
    assert max_partition_fraction(joined_df) < 0.5
