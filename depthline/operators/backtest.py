"""Backtest high-confidence signals, one position at a time, with spread costs on entry and exit.

Whether a signal is traded depends on every earlier trade, but no task holds the full history. A
position that is open at midnight blocks fewer than `horizon` signals, so each day has at most
`horizon` scenarios. All of them are simulated, and a pass over a summary with one row per day
selects the scenario that applies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions.direction import forward_return, gated_signal
from depthline.functions.numeric import BPS_PER_UNIT, finite_or_null, safe_divide
from depthline.operators.cleaning import normalize_bars
from depthline.operators.series import preceding_frame, cumulative_frame, with_offsets
from depthline.operators.signals import MODEL, get_current_predictions
from depthline.schema import BAR_KEY, DAY, NEUTRAL, SYMBOL, TIME, lead_name
from depthline.sources.workspace import stage

ACCOUNT_KEY = [MODEL, SYMBOL]
ACCOUNT_DAY_KEY = [*ACCOUNT_KEY, DAY]
TRADE_COLUMNS = ("entry_time", "exit_time", "side", "gross_bps", "net_bps")


def backtest(
    predictions: DataFrame, bars: DataFrame, threshold: float, horizon: int
) -> DataFrame:
    """Return the trades for each model and instrument, with cumulative profit and drawdown.

    A current Bullish or Bearish prediction with confidence of at least `threshold` opens a position
    at its bar and closes it `horizon` bars later, unless the previous position closes after the
    entry bar. Skipped signals and signals with an unknown return do not block later trades.
    """
    signals = compute_signal_returns(predictions, bars, threshold, horizon)
    return with_equity(select_non_overlapping_trades(signals, horizon))


def compute_signal_returns(
    predictions: DataFrame, bars: DataFrame, threshold: float, horizon: int
) -> DataFrame:
    """Compute each confident signal's return, gross and net of half-spreads on entry and exit."""
    quotes = normalize_bars(bars).select(*BAR_KEY, "mid_price", "spread")
    with_exits = with_offsets(
        quotes, leads=dict.fromkeys((TIME, "mid_price", "spread"), [horizon])
    )
    signals = get_current_predictions(predictions).select(
        MODEL, *BAR_KEY, gated_signal(threshold).alias("side")
    )

    gross = BPS_PER_UNIT * F.col("side") * forward_return(horizon) + 0.0
    spreads = F.col("spread") + F.col(lead_name("spread", horizon))
    cost = safe_divide(BPS_PER_UNIT / 2 * spreads, F.col("mid_price"))
    return (
        signals.filter(F.col("side") != NEUTRAL)
        .join(with_exits, list(BAR_KEY))
        .select(
            *ACCOUNT_DAY_KEY,
            F.col(TIME).alias("entry_time"),
            F.col(lead_name(TIME, horizon)).alias("exit_time"),
            "side",
            gross.alias("gross_bps"),
            finite_or_null(gross - cost).alias("net_bps"),
        )
        .filter(F.col("net_bps").isNotNull())
    )


def select_non_overlapping_trades(signals: DataFrame, horizon: int) -> DataFrame:
    """Keep the signals from `compute_signal_returns` that enter while no position is open."""
    sorted_signals = F.sort_array(F.collect_list(F.struct(*TRADE_COLUMNS))).alias(
        "signals"
    )
    daily = stage(
        signals.groupBy(*ACCOUNT_DAY_KEY).agg(sorted_signals), "daily-signals"
    ).rows

    def append_if_flat(acc: Column, signal: Column) -> Column:
        last_exit = F.coalesce(F.try_element_at(acc, F.lit(-1)).exit_time, "free_from")
        return F.when(signal.entry_time < last_exit, acc).otherwise(
            F.array_append(acc, signal)
        )

    trades = F.aggregate("signals", F.slice("signals", 1, 0), append_if_flat)
    return daily.join(_carry_over_exit_times(daily, horizon), ACCOUNT_DAY_KEY).select(
        *ACCOUNT_DAY_KEY, F.inline(trades)
    )


def with_equity(trades: DataFrame) -> DataFrame:
    """Add `equity_bps` (cumulative `net_bps`) and `drawdown_bps` from a peak that starts at 0."""
    intraday = cumulative_frame(
        Window.partitionBy(*ACCOUNT_DAY_KEY).orderBy("entry_time")
    )
    gains = trades.withColumn("gain", F.sum("net_bps").over(intraday))
    gains = stage(
        gains.withColumn("best_gain", F.max("gain").over(intraday)), "trades"
    ).rows

    prior_days = preceding_frame(Window.partitionBy(*ACCOUNT_KEY).orderBy(DAY))
    opening_equity = F.col("opening")
    daily_equity = (
        gains.groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            F.max_by("gain", "entry_time").alias("day_gain"),
            F.max("gain").alias("day_best"),
        )
        .withColumn(
            "opening", F.coalesce(F.sum("day_gain").over(prior_days), F.lit(0.0))
        )
        .withColumn(
            "earlier_peak", F.max(opening_equity + F.col("day_best")).over(prior_days)
        )
    )
    equity = opening_equity + F.col("gain")
    peak = F.greatest(F.lit(0.0), "earlier_peak", opening_equity + F.col("best_gain"))
    return gains.join(daily_equity, ACCOUNT_DAY_KEY).select(
        *ACCOUNT_KEY,
        *TRADE_COLUMNS,
        finite_or_null(equity).alias("equity_bps"),
        finite_or_null(peak - equity).alias("drawdown_bps"),
    )


def _carry_over_exit_times(daily_signals: DataFrame, horizon: int) -> DataFrame:
    """Compute `free_from` per account and day: the exit time of the last trade from prior days."""

    def update_exit_time(last_exit: Column, signal: Column) -> Column:
        return F.when(signal.entry_time < last_exit, last_exit).otherwise(
            signal.exit_time
        )

    def simulate_day(first_signal: Column) -> Column:
        last_exit = F.aggregate("signals", first_signal.entry_time, update_exit_time)
        return F.struct(
            first_signal.entry_time.alias("first_entry"), last_exit.alias("last_exit")
        )

    def append_day_exit(exit_times: Column, day: Column) -> Column:
        prev_exit = F.element_at(exit_times, -1)
        feasible = F.filter(
            day.ways, lambda scenario: scenario.first_entry >= prev_exit
        )
        return F.array_append(
            exit_times, F.coalesce(F.get(feasible, 0).last_exit, prev_exit)
        )

    scenarios = F.transform(F.slice("signals", 1, horizon), simulate_day).alias("ways")
    history = F.sort_array(F.collect_list(F.struct(DAY, "ways"))).alias("history")
    exit_times = F.aggregate(
        "history", F.array(F.col("history")[0].ways[0].first_entry), append_day_exit
    )
    return (
        daily_signals.select(*ACCOUNT_DAY_KEY, scenarios)
        .groupBy(*ACCOUNT_KEY)
        .agg(history)
        .select(
            *ACCOUNT_KEY,
            F.col("history")[DAY].alias(DAY),
            exit_times.alias("free_from"),
        )
        .select(*ACCOUNT_KEY, F.inline(F.arrays_zip(DAY, "free_from")))
    )
