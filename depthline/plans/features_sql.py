"""DuckDB SQL equivalents of the queries in `plans.features`."""

from depthline.plans.common_sql import (
    FINITE_SNAPSHOTS,
    VALID_SNAPSHOTS,
    QUOTES,
    RAW_NUMERIC_COLUMNS,
    UTC_DAY,
    each,
    feature_bars,
    grid,
    deduplicated_valid_snapshots,
    microstructure,
    period_start,
    rolling,
)
from depthline.plans.ingest_sql import CSV_SNAPSHOTS

_BOOK_COLUMNS = f"{', '.join(QUOTES)}, mid_price, spread, imbalance, weighted_mid"
_FEATURE_COLUMNS = f"{_BOOK_COLUMNS}, rolling_mean, rolling_std, z_score"
_BAR_COLUMNS = "symbol, system_time, mid_price, spread, imbalance, z_score"
_RAW_COLUMNS = (*RAW_NUMERIC_COLUMNS, "feed_note")
_PASSTHROUGH_COLUMNS = [name for name in _RAW_COLUMNS if name != "spread"]

_VALID_MERGED_SNAPSHOTS = deduplicated_valid_snapshots(
    """(SELECT *, false AS is_late FROM book_snapshots
        UNION ALL BY NAME SELECT *, true AS is_late FROM late_snapshots)""",
    "seq DESC, is_late DESC",
)

SNAPSHOT_MICROSTRUCTURE = f"""
SELECT symbol, system_time, seq, {_BOOK_COLUMNS}
FROM {microstructure(f"(SELECT * EXCLUDE (spread) FROM {VALID_SNAPSHOTS})")}"""

SNAPSHOT_Z_SCORES = f"""
SELECT symbol, system_time, mid_price, rolling_mean, rolling_std, z_score
FROM {rolling(f"({SNAPSHOT_MICROSTRUCTURE})", 1000)}"""

OBSERVED_MINUTE_BARS = f"""
SELECT symbol, bar AS system_time, count(*) AS n_snapshots,
    {each("arg_max({0}, kept.system_time) FILTER ({0} IS NOT NULL) AS {0}", _RAW_COLUMNS)}
FROM (SELECT *, {period_start(60)} AS bar FROM {deduplicated_valid_snapshots(FINITE_SNAPSHOTS)}) AS kept
GROUP BY symbol, bar"""

MINUTE_QUOTES = f"""
SELECT symbol, system_time, {", ".join(QUOTES)}, quote_time, is_filled
FROM {grid(VALID_SNAPSHOTS)}"""

SEVEN_MINUTE_BARS = (
    f"SELECT {_BAR_COLUMNS} FROM {feature_bars(VALID_SNAPSHOTS, 7 * 60)}"
)

BARS_PER_RESOLUTION = " UNION ALL ".join(
    f"SELECT {minutes} AS interval_minutes, {_BAR_COLUMNS} FROM {feature_bars(VALID_SNAPSHOTS, minutes * 60)}"
    for minutes in (1, 5, 60)
)

CSV_MINUTE_FEATURES = f"""
SELECT symbol, system_time, {_FEATURE_COLUMNS}
FROM {feature_bars(deduplicated_valid_snapshots(f"({CSV_SNAPSHOTS})", "file_id DESC, row_index DESC"))}"""

MINUTE_FEATURES = f"""
SELECT symbol, system_time, {", ".join(_PASSTHROUGH_COLUMNS)}, {_FEATURE_COLUMNS}
FROM {rolling(microstructure(grid(deduplicated_valid_snapshots(FINITE_SNAPSHOTS), 60, [*_PASSTHROUGH_COLUMNS, *QUOTES])), 200)}"""

SECOND_FEATURES = f"""
SELECT symbol, system_time, {_FEATURE_COLUMNS} FROM {feature_bars(deduplicated_valid_snapshots("book_ticks"), 1, 1000)}"""

QUOTE_CHANGES = f"""
SELECT symbol, system_time,
    CASE WHEN a.is_filled IS NULL THEN 'insert' WHEN b.is_filled IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    a.bid_price_1 AS old_bid, a.ask_price_1 AS old_ask,
    a.bid_qty_1 AS old_bq, a.ask_qty_1 AS old_aq,
    b.bid_price_1 AS new_bid, b.ask_price_1 AS new_ask,
    b.bid_qty_1 AS new_bq, b.ask_qty_1 AS new_aq
FROM {grid(VALID_SNAPSHOTS)} AS a
FULL JOIN {grid(_VALID_MERGED_SNAPSHOTS)} AS b USING (symbol, system_time)
WHERE {" OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in QUOTES)}"""

MERGED_MINUTE_BARS = (
    f"SELECT {_BAR_COLUMNS} FROM {feature_bars(_VALID_MERGED_SNAPSHOTS)}"
)

LEAP_DAY_BARS = f"""
SELECT {_BAR_COLUMNS} FROM {feature_bars(VALID_SNAPSHOTS)} WHERE {UTC_DAY} = DATE '2024-02-29'"""

DAILY_BAR_SUMMARY = f"""
SELECT symbol, {UTC_DAY} AS utc_day, count(*) AS n_bars,
    arg_min(z_score, system_time) AS first_z_score,
    arg_max(mid_price, system_time) AS last_mid_price, avg(abs(z_score)) AS mean_abs_z_score
FROM {feature_bars(VALID_SNAPSHOTS)} GROUP BY ALL"""
