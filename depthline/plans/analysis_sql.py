"""DuckDB SQL reference implementations of the exact queries in `plans.analysis`."""

from depthline.plans.common_sql import (
    BAND,
    BARS,
    SYMBOL_TIME_WINDOW,
    VALID_SNAPSHOTS,
    LABELLED_BARS,
    PRESSURE,
    UTC_DAY,
    UTC_TIME,
    each,
    forward_return,
    grid,
    microstructure,
    period_start,
    quantile,
    sorted_values,
)
from depthline.schema import QUINTILE_NAMES

_BUCKET_NAME = f"{list(QUINTILE_NAMES)}[bucket + 1] AS bucket_name"

_CORRELATION = """CASE
    WHEN count(DISTINCT imbalance + 0) FILTER (r{0} IS NOT NULL) > 1
        AND count(DISTINCT r{0}) FILTER (imbalance IS NOT NULL) > 1
    THEN corr(imbalance, r{0}) END"""

_RETURNS = f"""(
    SELECT *, 0 AS market, {forward_return(1)} AS r1, {forward_return(5)} AS r5,
        {forward_return(10)} AS r10
    FROM {BARS})"""


def _bucketed(key: str) -> str:
    return f"""(
    SELECT *, coalesce(list_unique(edges) = 6, false) AS edges_distinct,
        CASE WHEN edges_distinct THEN
            {" + ".join(f"(edges[{k}] < imbalance)::INTEGER" for k in (2, 3, 4, 5))} END AS bucket
    FROM {_RETURNS} LEFT JOIN (
        SELECT {key}, [{quantile("k", 5)} FOR k IN range(6)] AS edges
        FROM {sorted_values(_RETURNS, "imbalance", key)}) USING ({key}))"""


def _mean_bps(return_expr: str) -> str:
    return f"round_even(avg({return_expr}) * 1e4 * 100, 0) / 100 + 0"


def _correlation_by_horizon(horizons: str, keys: str) -> str:
    window_spec = "PARTITION BY symbol, horizon ORDER BY system_time"
    return f"""
    SELECT {keys}, count(imbalance + r) AS n_pairs, {_CORRELATION.format("")} AS correlation
    FROM (
        SELECT *, {UTC_DAY} AS utc_day, {forward_return("horizon", window_spec)} AS r
        FROM (SELECT *, unnest({horizons})::INTEGER AS horizon FROM {BARS}))
    GROUP BY {keys}"""


def _with_run_ids(state_expr: str) -> str:
    return f"""(
    SELECT *, system_time = max(system_time) OVER (PARTITION BY symbol) AS is_last,
        row_number() OVER ({SYMBOL_TIME_WINDOW})
            - row_number() OVER (PARTITION BY symbol, state ORDER BY system_time) AS run
    FROM (SELECT *, {state_expr} AS state FROM {BARS}))"""


_BPS_PER_BUCKET = ", ".join(
    f"{_mean_bps(f'CASE WHEN bucket = {bucket} THEN r5 END')} AS bps_{name.replace(' ', '_')}"
    for bucket, name in enumerate(QUINTILE_NAMES)
)

RETURN_STUDY = f"""
SELECT symbol, {each(_CORRELATION + " AS corr_{0}", [1, 5, 10])}, edges_distinct, {_BPS_PER_BUCKET}
FROM {_bucketed("symbol")} GROUP BY symbol, edges_distinct"""

QUINTILE_BARS = f"""
SELECT symbol, system_time, edges_distinct, bucket, {_BUCKET_NAME} FROM {_bucketed("symbol")}"""

POOLED_QUINTILE_RETURNS = f"""
SELECT bucket, {_BUCKET_NAME}, edges[bucket + 1] AS lower_edge, edges[bucket + 2] AS upper_edge,
    count(*) AS n_bars, {each(_mean_bps("r{0}") + " AS bps_{0}", [1, 5, 10])}
FROM {_bucketed("market")} WHERE bucket IS NOT NULL GROUP BY bucket, edges"""

DAILY_CORRELATION = _correlation_by_horizon("[1, 5, 10]", "symbol, utc_day, horizon")

SIGNAL_DECAY = f"""
SELECT horizon, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM (SELECT unnest(range(1, 61))::INTEGER AS horizon)
LEFT JOIN ({_correlation_by_horizon("range(1, 61)", "horizon")}) USING (horizon)"""

WEIGHTED_MID_ACCURACY = f"""
SELECT symbol, count(*) AS n_bars, avg(abs(r)) * 1e4 AS mid_error_bps,
    avg(abs(r - lean)) * 1e4 AS weighted_mid_error_bps,
    count(*) FILTER (r <> 0 AND lean <> 0) AS n_moves,
    count(*) FILTER (r <> 0 AND sign(r) = sign(lean)) / nullif(n_moves, 0) AS hit_rate
FROM (
    SELECT symbol, {forward_return(1)} AS r, weighted_mid / nullif(mid_price, 0) - 1 AS lean
    FROM {microstructure(grid(VALID_SNAPSHOTS))})
WHERE r IS NOT NULL AND lean IS NOT NULL GROUP BY symbol"""

REGIME_PANELS = f"""
SELECT symbol, system_time, strftime({UTC_TIME}, '%b %d') AS day_label, mid_price, spread,
    spread_p99, CASE WHEN spread IS NOT NULL THEN least(spread, spread_p99) END AS spread_capped,
    imbalance, {PRESSURE} AS pressure, z_score, {BAND} AS band
FROM {BARS} LEFT JOIN (
    SELECT symbol, {quantile(99, 100)} AS spread_p99
    FROM {sorted_values(BARS, "spread", "symbol")}) USING (symbol)"""

HOURLY_EXTREMES = f"""
SELECT symbol, {period_start(3600)} AS hour_start, count(*) AS n_bars,
    arg_min(mid_price, system_time) FILTER (mid_price IS NOT NULL) AS first_mid,
    arg_max(mid_price, system_time) FILTER (mid_price IS NOT NULL) AS last_mid,
    min(mid_price) AS min_mid, max(mid_price) AS max_mid, max(spread) AS max_spread,
    count(*) FILTER (imbalance > 0) AS n_buy, count(*) FILTER (imbalance < 0) AS n_sell,
    min(z_score) AS min_z_score, max(z_score) AS max_z_score
FROM {BARS} GROUP BY ALL"""

DAILY_SPREAD_CAPS = f"""
SELECT symbol, utc_day, len(sorted) AS n_bars, spread_p99,
    len([value FOR value IN sorted IF value > spread_p99]) AS n_above, sorted[-1] AS max_spread
FROM (
    SELECT *, {quantile(99, 100)} AS spread_p99
    FROM {sorted_values(BARS, "spread", f"symbol, {UTC_DAY} AS utc_day")})"""

PRESSURE_RUNS = f"""
SELECT symbol, min(system_time) AS start_time, max(system_time) AS end_time, state AS pressure,
    count(*) AS n_bars, avg(imbalance) AS mean_imbalance,
    (last(mid_price ORDER BY system_time) / nullif(first(mid_price ORDER BY system_time), 0) - 1)
        * 1e4 AS move_bps
FROM {_with_run_ids(PRESSURE)} WHERE state <> 'none' GROUP BY symbol, state, run"""

ANOMALY_RUNS = f"""
SELECT symbol, min(system_time) AS start_time, max(system_time) AS end_time, state AS band,
    count(*) AS n_bars, first(z_score ORDER BY abs(z_score) DESC, system_time) AS peak_z_score,
    first(system_time ORDER BY abs(z_score) DESC, system_time) AS peak_time,
    bool_or(is_last) AS is_open
FROM {_with_run_ids(BAND)} WHERE state <> 'normal' GROUP BY symbol, state, run"""

REGIME_RETURNS = f"""
SELECT {PRESSURE} AS pressure, {BAND} AS band, count(*) FILTER (target = -1) AS n_bearish,
    count(*) FILTER (target = 0) AS n_neutral, count(*) FILTER (target = 1) AS n_bullish,
    avg(r) * 1e4 AS mean_return_bps
FROM {LABELLED_BARS} WHERE r IS NOT NULL GROUP BY ALL"""
