"""DuckDB SQL for the final results of the queries in `plans.live` that do not run a model."""

from depthline.plans.common_sql import (
    BAND,
    SYMBOL_TIME_WINDOW,
    INPUTS,
    VALID_SNAPSHOTS,
    PRESSURE,
    QUOTES,
    each,
    feature_bars,
    first_deliveries,
    deduplicated_valid_snapshots,
    microstructure,
    period_start,
    with_inputs_and_target,
)
from depthline.plans.features_sql import SNAPSHOT_MICROSTRUCTURE
from depthline.plans.ingest_sql import CSV_SNAPSHOTS
from depthline.plans.monitoring_sql import class_metrics
from depthline.schema import REQUIRED_COLUMNS

_ON_TIME_BARS = with_inputs_and_target(
    first_deliveries(
        "(FROM bar_feed WHERE received_at <= system_time + INTERVAL 10 MINUTE)"
    )
)

_MINUTE_QUOTES = f"""(
    SELECT symbol, {period_start(60)} AS bar, count(*) AS n_snapshots,
        {each("arg_max({0}, system_time) FILTER ({0} IS NOT NULL) AS {0}", QUOTES)}
    FROM {VALID_SNAPSHOTS} GROUP BY ALL)"""


def within_watermark(snapshots: str, delay_seconds: int) -> str:
    """Keep snapshots at most `delay_seconds` behind their instrument's max event time so far."""
    return f"""(
    SELECT * FROM {snapshots}
    QUALIFY system_time + to_seconds({delay_seconds})
        >= max(system_time) OVER (PARTITION BY symbol ORDER BY seq))"""


INGESTED_FILES = f"""
SELECT file_id, symbol, count(*) AS n_rows,
    count(*) FILTER ({" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS)}) AS n_complete,
    min(system_time) AS first_time, max(system_time) AS last_time
FROM ({CSV_SNAPSHOTS}) GROUP BY ALL"""

OBSERVED_MICROSTRUCTURE = f"""
SELECT symbol, bar AS system_time, n_snapshots, mid_price, spread, imbalance, weighted_mid
FROM {microstructure(_MINUTE_QUOTES)}"""

LATEST_BOOKS = f"""
SELECT * FROM ({SNAPSHOT_MICROSTRUCTURE})
QUALIFY system_time = max(system_time) OVER (PARTITION BY symbol)"""

TIMELY_SECOND_BARS = f"""
SELECT symbol, system_time, mid_price, spread, imbalance, z_score
FROM {feature_bars(deduplicated_valid_snapshots(within_watermark("book_ticks", 30)), 1, 1000)}"""

LIVE_INPUTS = (
    f"SELECT symbol, system_time, {INPUTS} FROM {_ON_TIME_BARS} WHERE position >= 10"
)

MATURED_LABELS = f"""
SELECT symbol, system_time, lead(system_time, 5) OVER ({SYMBOL_TIME_WINDOW}) AS outcome_time,
    r AS future_return_5, target
FROM {_ON_TIME_BARS} QUALIFY target IS NOT NULL"""

Z_SCORE_ALERTS = f"""
SELECT symbol, system_time, {BAND} AS band, z_score, {PRESSURE} AS pressure
FROM {_ON_TIME_BARS}
QUALIFY band <> 'normal' AND band IS DISTINCT FROM lag(band) OVER ({SYMBOL_TIME_WINDOW})"""

HOURLY_PRECISION = f"""
SELECT model_name, hour_start, class_name, n_predicted, n_correct, precision,
    precision < 0.5 AS low_precision
FROM {class_metrics("model_name, hour_start")} WHERE label <> 0"""
