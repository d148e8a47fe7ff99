"""Test cleaning, resampling and rolling statistics against hand-computed values and pandas."""

import statistics
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depthline.config import FeatureConfig
from depthline.operators.features import (
    feature_bars,
    build_features_from_chunks,
    compute_snapshot_features,
    get_valid_quotes,
)
from depthline.operators.resampling import (
    Grid,
    split_into_grid_chunks,
    resample_snapshots,
)
from depthline.sources.tables import read_table
from tests.support import at, collect_column, collect_records, make_snapshot, snapshots

THREE_MINUTE_WINDOW_CONFIG = FeatureConfig("1min", rolling_window=3)


def test_feature_bars_match_hand_computed_values(spark):
    rows = [
        make_snapshot(0, at(0, 10), 100, (30, 10)),
        make_snapshot(1, at(0, 50), 102, (None, 20)),
        make_snapshot(2, at(1, 30), 103, (5, 5)),
        make_snapshot(3, at(1, 30), 104, (10, 30)),
        make_snapshot(4, at(2, 15), 105, (7, 7)),
        make_snapshot(5, at(2, 15), 105, (7, 7), distances=(0.01, -0.01)),
        make_snapshot(6, at(3, 20), 106, (8, 8), distances=(0, 0)),
        make_snapshot(7, at(5), 98, (0, 0)),
        make_snapshot(8, at(4, 59), 110, (40, 10)),
    ]
    expected = {
        "bid_qty_1": [30, 10, 10, 10, 40, 0],
        "mid_price": [102, 104, 104, 104, 110, 98],
        "spread": [2.04, 2.08, 2.08, 2.08, 2.2, 1.96],
        "imbalance": [0.2, -0.5, -0.5, -0.5, 0.6, None],
        "weighted_mid": [102.204, 103.48, 103.48, 103.48, 110.66, None],
        "rolling_mean": [102, 103, 103.333333, 104, 106, 104],
        "rolling_std": [None, 1.414214, 1.154701, 0, 3.464102, 6],
        "z_score": [0, 0.707107, 0.577350, 0, 1.154701, -1],
    }
    config = replace(THREE_MINUTE_WINDOW_CONFIG, precision="double")
    bars = collect_records(feature_bars(snapshots(spark, rows), config), "system_time")
    assert [bar["system_time"] for bar in bars] == [at(minute) for minute in range(6)]
    for name, values in expected.items():
        assert [bar[name] for bar in bars] == pytest.approx(values, abs=1e-6), name


@pytest.mark.parametrize("precision, spread", [("double", 0.01), ("float", 0.01171875)])
def test_precision_affects_tight_spread(spark, precision, spread):
    tight_spread_df = snapshots(
        spark, [make_snapshot(0, at(), 56_000, distances=(0, 0.01 / 56_000))]
    )
    assert collect_column(
        compute_snapshot_features(tight_spread_df, precision), "spread"
    ) == pytest.approx([spread])


def test_resampling_origin_is_midnight_of_first_day_per_symbol(spark):
    rows = [
        make_snapshot(0, at(10, 5, days=1), 100),
        make_snapshot(1, at(1), 100, distances=(0, 0)),
        make_snapshot(2, at(-1, days=1), 100, symbol="B"),
        make_snapshot(3, at(10, 5, days=1), 100, symbol="B"),
    ]
    bars_df = feature_bars(snapshots(spark, rows), FeatureConfig("7min"))
    assert collect_column(bars_df, "system_time") == [
        at(minute, days=1) for minute in (7, -5, 2, 9)
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    quotes=st.dictionaries(
        st.integers(-90_000, 90_000),
        st.tuples(st.integers(99, 102), st.none() | st.integers(0, 5)),
        min_size=1,
        max_size=25,
    ),
    interval=st.sampled_from(["13s", "1min", "7min", "5h"]),
    window=st.sampled_from([1, 2, 17]),
)
def test_bars_around_unix_epoch_match_pandas(spark, quotes, interval, window):
    times = pd.to_datetime(list(quotes), unit="s", utc=True)
    rows = [
        make_snapshot(
            seq, time.to_pydatetime(), mid, (size, 1), distances=(-0.25, 0.25)
        )
        for seq, (time, (mid, size)) in enumerate(zip(times, quotes.values()))
    ]
    quotes_pdf = pd.DataFrame(
        list(quotes.values()), times, ["mid", "size"], dtype=float
    )
    expected_pdf = quotes_pdf.sort_index().resample(interval).last().ffill()

    bars_df = feature_bars(snapshots(spark, rows), FeatureConfig(interval, window))
    actual_pdf = pd.DataFrame(collect_records(bars_df, "system_time"))
    assert list(actual_pdf.system_time) == list(expected_pdf.index)
    np.testing.assert_array_equal(
        actual_pdf.bid_qty_1.astype(float), expected_pdf["size"]
    )
    rolling_mid = expected_pdf.mid.rolling(window, min_periods=1)
    np.testing.assert_allclose(actual_pdf.rolling_mean, rolling_mid.mean())
    np.testing.assert_allclose(
        actual_pdf.rolling_std.astype(float), rolling_mid.std(), atol=1e-5
    )


def test_bars_are_identical_across_chunk_sizes(spark, awkward_dir):
    step = THREE_MINUTE_WINDOW_CONFIG.step
    resampled_df = resample_snapshots(
        get_valid_quotes(read_table(spark, awkward_dir, "book_snapshots")), step
    )

    def collect_bars(chunk_span):
        grid = Grid(step, chunk_span, warm_up=11)
        chunks_df = split_into_grid_chunks(resampled_df, grid)
        return collect_records(
            build_features_from_chunks(chunks_df, grid), "symbol", "system_time"
        )

    assert (
        collect_bars(3 * step)
        == collect_bars(50 * step + 1)
        == collect_bars(10**6 * step)
    )
