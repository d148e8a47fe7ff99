"""Test reports against hand-computed results on small tables."""

import math

import pytest

from depthline.operators.drift import compute_input_drift
from depthline.plans import features
from tests.support import BAR_SCHEMA, SNAPSHOT_SCHEMA, at, make_snapshot

WIDE = (-0.25, 0.25)
CROSSED = (0.25, -0.25)
TIGHT = (-1e-12, 1e-12)
NULL_BAR = (None,) * 4

# A's per-minute mid prices are 100, 100, 100, 104 and 208. B's book is locked at float precision.
SNAPSHOTS = [
    *[make_snapshot(1, at(seconds=10), 100, distances=WIDE)] * 2,
    make_snapshot(2, at(3), 104, (10, 30), WIDE),
    make_snapshot(3, at(1.5), 100, distances=CROSSED),
    make_snapshot(4, None, 100),
    make_snapshot(5, at(4), 104, distances=WIDE),
    make_snapshot(6, at(4), 208, distances=WIDE),
    make_snapshot(7, at(0), 100, distances=TIGHT, symbol="B"),
]
INCREMENTAL_BATCH = [
    make_snapshot(8, at(2), 96, distances=WIDE),
    make_snapshot(9, at(4), 208, distances=CROSSED),
    make_snapshot(10, at(-1), 100, distances=WIDE),
]

# The first three bars have forward returns of +1%, 0 and -2%.
MIDS = (100.0, 100.0, 100.0, 100.0, 100.0, 101.0, 100.0, 98.0)
IMBALANCES = (0.5, 0.5, -0.5, 0.0, None, 0.5, 0.5, 0.5)
BARS = [("A", at(i), MIDS[i], i + 1.0, IMBALANCES[i], i - 3.0) for i in range(8)]

# After deduplication, model m predicts Bullish for all three bars, and both of model n's
# predictions are correct.
SCORES = [
    (1, "m", "A", at(0), 0.125, 0.125, 0.75),
    (2, "m", "A", at(1), 0.125, 0.25, 0.625),
    (3, "m", "A", at(2), 0.75, 0.125, 0.125),
    (4, "m", "A", at(2), 0.125, 0.125, 0.75),
    (5, "n", "A", at(0), 0.25, 0.25, 0.5),
    (6, "n", "A", at(2), 0.5, 0.25, 0.25),
]
SCORE_SCHEMA = (
    "score_id long, model_name string, symbol string, system_time timestamp, "
    "p_bearish double, p_neutral double, p_bullish double"
)
FEED = [(1, at(1), *BARS[0]), (2, at(2), *BARS[0]), (3, at(14), *BARS[3])]


def get_expected_signals(model, threshold_pct, direction):
    if model == "n" and threshold_pct <= 50:
        return 1, 1, 1, 1
    if (model, direction) == ("m", 1) and threshold_pct <= 75:
        return (3, 1, 1 / 3, 1) if threshold_pct <= 60 else (2, 1, 1 / 2, 1)
    return 0, 0, 0, 0


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("by-hand")
    tables = {
        "book_snapshots": (SNAPSHOTS, SNAPSHOT_SCHEMA),
        "late_snapshots": (INCREMENTAL_BATCH, SNAPSHOT_SCHEMA),
        "feature_bars": (BARS, BAR_SCHEMA),
        "prediction_log": (SCORES, SCORE_SCHEMA),
        "bar_feed": (FEED, f"seq long, received_at timestamp, {BAR_SCHEMA}"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_detects_drift_when_all_values_are_in_top_decile(spark):
    schema = "system_time timestamp, x double"
    baseline_df, live_df = (
        spark.createDataFrame([(at(0), float(x)) for x in values], schema)
        for values in (range(1, 11), [10] * 5)
    )
    # With additive smoothing of 0.5 per bin, proportions shift from 0.1 to 0.05 (top bin: 0.55).
    expected_psi = 9 * 0.05 * math.log(2) + 0.45 * math.log(5.5)
    (row,) = compute_input_drift(baseline_df, live_df, ["x"]).collect()
    assert tuple(row) == (at(0).date(), "x", 5, pytest.approx(expected_psi), True)
