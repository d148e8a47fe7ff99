"""DuckDB SQL equivalents of the queries in `plans.datasets`."""

from depthline.plans.common_sql import (
    BARS,
    HAS_ALL_INPUTS,
    SYMBOL_TIME_WINDOW,
    INPUT_NAMES,
    INPUTS,
    VALID_SNAPSHOTS,
    LABELLED_BARS,
    class_name,
    each,
    feature_bars,
    first_deliveries,
    forward_return,
    with_inputs_and_target,
)

_BARS_PER_SETTING = f"""(
    SELECT *,
        {forward_return("target_horizon_min", "PARTITION BY config_id, symbol ORDER BY position")}
            AS own_return
    FROM (SELECT * EXCLUDE (setting), setting.* FROM (
        SELECT *, unnest((SELECT list(ml_configs) FROM ml_configs)) AS setting
        FROM {LABELLED_BARS}))
    WHERE target_horizon_min >= 1)"""

FORWARD_RETURNS = f"""
SELECT symbol, system_time, {forward_return(1)} AS future_return_1,
    {forward_return(5)} AS future_return_5, {forward_return(10)} AS future_return_10
FROM {BARS}"""

DIRECTION_LABELS = f"""
SELECT symbol, system_time, target, {class_name("target")} AS target_name FROM {LABELLED_BARS}"""

CLASS_SHARES = f"""
SELECT symbol, target, count(*) AS n_bars,
    count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share
FROM {LABELLED_BARS} WHERE target IS NOT NULL GROUP BY symbol, target"""

LABEL_BALANCE_PER_SETTING = f"""
SELECT config_id,
    {each("coalesce(n_{0}, 0) AS n_{0}", ["bearish", "neutral", "bullish", "unlabelled"])}
FROM ml_configs LEFT JOIN (
    SELECT config_id, count(*) FILTER (own_return < -return_threshold_bps / 1e4) AS n_bearish,
        count(*) FILTER (abs(own_return) <= return_threshold_bps / 1e4) AS n_neutral,
        count(*) FILTER (own_return > return_threshold_bps / 1e4) AS n_bullish,
        count(*) - count(own_return) AS n_unlabelled
    FROM {_BARS_PER_SETTING} GROUP BY config_id) USING (config_id)
WHERE target_horizon_min >= 1 AND return_threshold_bps >= 0 AND isfinite(return_threshold_bps)"""

COMPLETE_INPUTS = f"""
SELECT symbol, system_time, {INPUTS} FROM {LABELLED_BARS} WHERE {HAS_ALL_INPUTS}"""

LAGGED_VALUES = f"""
SELECT symbol, system_time, lag_bars, lag(imbalance, lag_bars) OVER w AS imbalance_lag,
    lag(z_score, lag_bars) OVER w AS z_score_lag
FROM (
    SELECT *, unnest((SELECT list_distinct(flatten(list(lags))) FROM ml_configs)) AS lag_bars
    FROM {BARS})
WHERE lag_bars >= 1
WINDOW w AS (PARTITION BY symbol, lag_bars ORDER BY system_time)"""

SPLIT_MATRIX = f"""
SELECT symbol, system_time, {INPUTS}, target,
    CASE WHEN row_number() OVER ({SYMBOL_TIME_WINDOW})
            <= floor(8e-1 * count(*) OVER (PARTITION BY symbol))
        THEN 'train' ELSE 'test' END AS split
FROM {LABELLED_BARS} WHERE target IS NOT NULL AND {HAS_ALL_INPUTS}"""

CLASS_WEIGHTS = f"""
SELECT target, count(*) AS n_bars, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({SPLIT_MATRIX}) WHERE split = 'train' GROUP BY target"""

DATASET_ROW_COUNTS = f"""
WITH holes AS (
    SELECT symbol, system_time, list(lag_bars) AS missing_lags FROM ({LAGGED_VALUES})
    WHERE imbalance_lag IS NULL OR z_score_lag IS NULL GROUP BY ALL),
flags AS (
    SELECT config_id, symbol, test_size, own_return IS NOT NULL AS labelled,
        imbalance_delta_1 + imbalance_delta_3 + imbalance_delta_5 + rel_spread IS NOT NULL
            AND NOT coalesce(list_has_any(lags, missing_lags), false) AS complete
    FROM {_BARS_PER_SETTING} LEFT JOIN holes USING (symbol, system_time)
    WHERE test_size > 0 AND test_size < 1)
SELECT config_id, symbol, count(*) AS n_loaded, count(*) FILTER (labelled) AS n_labelled,
    count(*) FILTER (complete) AS n_complete,
    floor(count(*) FILTER (labelled AND complete) * (1 - test_size))::BIGINT AS n_train,
    count(*) FILTER (labelled AND complete) - n_train AS n_test
FROM flags GROUP BY config_id, symbol, test_size"""

LATEST_INPUTS = f"""
SELECT symbol, system_time, position AS n_bars,
    CASE WHEN position < 10 THEN 'short_history' WHEN {HAS_ALL_INPUTS} THEN 'ok'
        ELSE 'missing_inputs' END AS status,
    {each("CASE WHEN position >= 10 THEN {0} END AS {0}", INPUT_NAMES)}
FROM {with_inputs_and_target(first_deliveries("bar_feed"))}
QUALIFY position = max(position) OVER (PARTITION BY symbol)"""

SNAPSHOT_TRAINING_SET = f"""
SELECT symbol, system_time, {INPUTS}, target
FROM {with_inputs_and_target(feature_bars(VALID_SNAPSHOTS))}
WHERE target IS NOT NULL AND {HAS_ALL_INPUTS}"""

PURGED_SPLIT = f"""
WITH usable AS (
    SELECT symbol, system_time, target, position,
        row_number() OVER (PARTITION BY symbol ORDER BY position)
            > floor(8e-1 * count(*) OVER (PARTITION BY symbol)) AS is_test
    FROM {LABELLED_BARS} WHERE target IS NOT NULL AND {HAS_ALL_INPUTS})
SELECT symbol, system_time, target,
    CASE WHEN is_test THEN 'test'
        WHEN position + 5 < min(position) FILTER (is_test) OVER (PARTITION BY symbol) THEN 'train'
        ELSE 'purged' END AS split
FROM usable"""
