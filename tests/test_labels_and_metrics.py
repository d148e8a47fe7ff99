"""Test labels, model inputs, return studies and metrics against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from depthline.config import ModelConfig
from depthline.functions.clock import day_label, format_iso_time
from depthline.functions.direction import gated_signal, input_names
from depthline.functions.numeric import rounded_bps
from depthline.operators import dataset, evaluation, regimes, studies, sweeps
from depthline.operators.signals import with_prediction
from depthline.schema import PROBABILITY_COLUMNS
from tests.support import BAR_SCHEMA, at, collect_column, collect_records

CONFIG = ModelConfig()
MIDS = [100, 100.01, 100.05, 100, 99.9, 100.03, 100.02, 100, 100.01, 100, 99.95, 100.02]
IMBALANCES = [0.1, -0.2, 0.4, 0, 0.5, -0.3, 0.2, -0.1, 0.3, -0.4, 0.6, -0.5]
Z_SCORES = [0, 0.5, 1.5, -0.5, -2.5, 1, 0.25, -0.25, 2, -1, -2, 2.5]


def make_bars(spark, imbalances=IMBALANCES):
    rows = [
        ("A", at(minute), float(mid), 0.02, float(imbalance), float(z))
        for minute, (mid, imbalance, z) in enumerate(zip(MIDS, imbalances, Z_SCORES))
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_targets_with_default_config(spark):
    targets = collect_column(dataset.with_target(make_bars(spark), CONFIG), "target")
    assert targets == [1, 0, -1, 0, 1, -1, 0] + [None] * 5


def test_target_horizon_and_threshold_are_configurable(spark):
    config = ModelConfig(target_horizon_min=1, return_threshold_bps=6)
    targets = collect_column(dataset.with_target(make_bars(spark), config), "target")
    assert targets == [0, 0, 0, -1, 1, 0, 0, 0, 0, 0, 1, None]


def test_split_excludes_bars_missing_inputs_or_target(spark):
    split_df = dataset.split_by_time(
        dataset.build_labelled_matrix(make_bars(spark), CONFIG), 0.2
    )
    assert collect_column(split_df, "system_time") == [at(5), at(6)]
    assert collect_column(split_df, "split") == ["train", "test"]


def test_split_uses_double_precision_cutoff_and_validates_inputs(spark):
    df = spark.range(90).selectExpr(
        "'A' symbol", "timestamp_seconds(id * 9000) system_time"
    )
    split_df = dataset.split_by_time(df.withColumn("target", F.lit(0)), 0.3)
    assert collect_column(split_df, "split") == ["train"] * 62 + ["test"] * 28
    with pytest.raises(ValueError, match="target"):
        dataset.split_by_time(df, 0.3)
    with pytest.raises(ValueError, match="test_size"):
        dataset.split_by_time(split_df, 1.0)


def test_latest_inputs(spark):
    (row,) = collect_records(dataset.get_latest_inputs(make_bars(spark), CONFIG))
    assert (row["system_time"], row["n_bars"], row["status"]) == (at(11), 12, "ok")
    expected = [-1.1, -0.8, -0.7, 0.00019996, 0.6, -0.4, 0.3, -2, -1, 2]
    assert [row[name] for name in input_names(CONFIG.lags)] == pytest.approx(expected)


def test_return_study(spark):
    (row,) = studies.compute_return_study(make_bars(spark)).collect()
    assert row[1:4] == pytest.approx([0.448243, 0.520660, -1], abs=1e-6)
    assert row[4:] == (True, -8.0, 1.0, 2.0, 0.0, 2.51)


def test_constant_imbalance_has_no_correlation_or_quintiles(spark):
    bars = make_bars(spark, [0.1] * 12)
    assert studies.compute_return_study(bars).first()[1:] == (
        None,
        None,
        None,
        False,
        *[None] * 5,
    )
    assert studies.compute_pooled_quintile_returns(bars).isEmpty()


def test_ties_share_a_quintile(spark):
    bars = make_bars(spark, [1, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9])
    assert collect_column(studies.assign_imbalance_quintiles(bars), "bucket") == [
        0,
        0,
        0,
        0,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
    ]


def test_regime_thresholds_are_exclusive(spark):
    rows = collect_records(regimes.build_regime_panels(make_bars(spark)), "system_time")
    assert [i for i, row in enumerate(rows) if row["pressure"] == "none"] == [3]
    bands = {i: row["band"] for i, row in enumerate(rows) if row["band"] != "normal"}
    assert bands == {4: "low", 11: "high"}


def test_studies_handle_empty_input(spark):
    bars = make_bars(spark, [])
    assert studies.estimate_quintile_returns(bars).isEmpty()
    assert studies.compute_pooled_quintile_returns(bars).isEmpty()
    assert studies.compute_return_study(bars).isEmpty()
    assert sorted(studies.compute_signal_decay(bars, 2).collect()) == [
        (1, 0, None),
        (2, 0, None),
    ]


@pytest.mark.parametrize(
    "sweep", [sweeps.label_balance, sweeps.lagged_values, sweeps.dataset_row_counts]
)
def test_sweeps_return_no_rows_for_empty_config_list(spark, sweep):
    assert sweep(make_bars(spark), []).collect() == []


def test_basis_points_round_half_even(spark):
    fractions = (1 / 128, 3 / 128, -1e-9)
    rounded = (
        spark.range(1)
        .select(*(rounded_bps(F.lit(value)) for value in fractions))
        .first()
    )
    assert list(map(str, rounded)) == ["78.12", "234.38", "0.0"]


def test_timestamps_are_formatted_in_utc(spark):
    timestamps = [at(seconds=-0.25), at(5), at(seconds=1e-6, days=-20_000)]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "time timestamp")
    formatted = df.select(format_iso_time("time"), day_label("time")).collect()
    assert formatted == [(ts.isoformat(), ts.strftime("%b %d")) for ts in timestamps]


def test_prediction_decoding_and_confidence_gating(spark):
    probs = [
        (0.6, 0.3, 0.1),
        (0.2, 0.25, 0.55),
        (0.4, 0.2, 0.4),
        (0.1, 0.8, 0.1),
        (None,) * 3,
    ]
    scores = with_prediction(spark.createDataFrame(probs, PROBABILITY_COLUMNS))
    decoded = scores.select("prediction", gated_signal(0.6)).collect()
    assert decoded == [(-1, -1), (1, 0), (-1, 0), (0, 0), (None, None)]


@pytest.fixture
def judged(spark):
    y_true = [-1, -1, -1, 0, 0, 0, 0, 1, 1, 1]
    y_pred = [-1, -1, 1, 0, 0, 1, -1, 1, 0, -1]
    return spark.createDataFrame(
        list(zip(y_true, y_pred)), "target int, prediction int"
    )


def test_class_report(judged):
    expected = {
        "Bearish": (0.5, 0.666667, 0.571429, 3, 0.5),
        "Neutral": (0.666667, 0.5, 0.571429, 4, 0.5),
        "Bullish": (0.333333, 0.333333, 0.333333, 3, 0.5),
        "macro avg": (0.5, 0.5, 0.492063, 10, 0.5),
        "weighted avg": (0.516667, 0.5, 0.5, 10, 0.5),
    }
    report = evaluation.class_report(evaluation.confusion_cells(judged)).collect()
    assert {
        row.entry: tuple(round(value, 6) for value in row[1:]) for row in report
    } == expected


def test_class_weights_ignore_absent_classes(judged):
    weights = collect_column(dataset.class_weights(judged), "weight", "target")
    assert weights == pytest.approx([10 / 9, 10 / 12, 10 / 9])
    weights = collect_column(
        dataset.class_weights(judged.filter("target < 1")), "weight", "target"
    )
    assert weights == pytest.approx([7 / 6, 7 / 8])
