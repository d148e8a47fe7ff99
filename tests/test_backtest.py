"""Test the backtest against hand-computed trades and a sequential reference implementation."""

import random

import pytest

from depthline.cli import main
from depthline.operators.backtest import backtest
from tests.support import BAR_SCHEMA, assert_same_rows, at, collect_records

SCORE_LOG_SCHEMA = (
    "score_id long, model_name string, symbol string, system_time timestamp, "
    "p_bearish double, p_neutral double, p_bullish double"
)
SELL = (0.6, 0.2, 0.2)
HOLD = (0.1, 0.8, 0.1)
BUY = (0.1, 0.2, 0.7)
UNSURE = (0.2, 0.3, 0.5)


def make_score_log_and_bars(spark, history):
    """Build the score log and bars for one model and symbol from (time, mid price, probabilities)."""
    scores = [(n, "m", "A", time, *probs) for n, (time, _, probs) in enumerate(history)]
    bars = [("A", time, float(mid), 0.02, 0.0, 0.0) for time, mid, _ in history]
    return spark.createDataFrame(scores * 2, SCORE_LOG_SCHEMA), spark.createDataFrame(
        bars, BAR_SCHEMA
    )


def compute_reference_trades(history, horizon):
    exit_index, equity, peak_equity = 0, 0.0, 0.0
    for i, (entry_time, entry_price, probs) in enumerate(history[:-horizon]):
        if (side := {SELL: -1, BUY: 1}.get(probs)) and i >= exit_index and entry_price:
            exit_index = i + horizon
            exit_time, exit_price, _ = history[exit_index]
            gross_bps = 10_000 * side * (exit_price / entry_price - 1)
            net_bps = gross_bps - 5000 * 0.04 / entry_price
            equity += net_bps
            peak_equity = max(peak_equity, equity)
            yield "m", "A", entry_time, exit_time, side, gross_bps, net_bps, equity, peak_equity - equity


def test_cli_backtest_matches_hand_computed_trades(spark, tmp_path):
    steps = [
        (100, BUY),
        (50, SELL),
        (99, UNSURE),
        (0, BUY),
        (100, SELL),
        (1, BUY),
        (97, BUY),
    ]
    paths = [str(tmp_path / name) for name in ("log", "bars", "trades")]
    for df, path in zip(
        make_score_log_and_bars(
            spark, [(at(n), *step) for n, step in enumerate(steps)]
        ),
        paths,
    ):
        df.write.parquet(path)
    assert main(["backtest", *paths[:2], "--horizon", "2", "--output", paths[2]]) == 0

    long_trade, short_trade = collect_records(
        spark.read.parquet(paths[2]), "entry_time"
    )
    assert list(long_trade.values())[:5] == ["m", "A", at(0), at(2), 1]
    assert list(long_trade.values())[5:] == pytest.approx([-100, -102, -102, 102])
    assert list(short_trade.values())[:5] == ["m", "A", at(4), at(6), -1]
    assert list(short_trade.values())[5:] == pytest.approx([300, 298, 196, 0])


@pytest.mark.parametrize("horizon", [1, 7])
def test_multi_day_positions_match_reference(spark, horizon):
    rng = random.Random(horizon)
    minutes = 0
    history = []
    for _ in range(600):
        minutes += rng.choice([1] * 12 + [700, 3000])
        probs = rng.choice([SELL, SELL, BUY, BUY, BUY, HOLD, UNSURE])
        history.append((at(minutes), rng.choice([0, *range(90, 110)]), probs))
    trades_df = backtest(*make_score_log_and_bars(spark, history), 0.6, horizon)
    expected_df = spark.createDataFrame(
        list(compute_reference_trades(history, horizon)), trades_df.schema
    )
    assert_same_rows(trades_df, expected_df)


def test_empty_input_returns_no_trades(spark):
    assert backtest(*make_score_log_and_bars(spark, []), 0.6, 5).count() == 0
