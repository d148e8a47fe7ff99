"""DuckDB SQL equivalents of the queries in `plans.monitoring`."""

from depthline.plans.common_sql import (
    BARS,
    HAS_ALL_INPUTS,
    SYMBOL_TIME_WINDOW,
    INPUTS,
    LABELLED_BARS,
    UTC_DAY,
    UTC_TIME,
    class_name,
    each,
    finite_or_null,
    first_deliveries,
    forward_return,
    period_start,
    quantile,
    sorted_values,
    with_inputs_and_target,
)

_PREDICTIONS = f"""(
    SELECT *, greatest(p_bearish, p_neutral, p_bullish) AS confidence,
        CASE confidence WHEN p_bearish THEN -1 WHEN p_neutral THEN 0 ELSE 1 END AS prediction
    FROM (
        SELECT model_name, symbol, system_time,
            {each(finite_or_null("p_{0}") + " AS p_{0}", ["bearish", "neutral", "bullish"])}
        FROM prediction_log
        QUALIFY row_number() OVER (
            PARTITION BY model_name, symbol, system_time ORDER BY score_id DESC) = 1)
    WHERE confidence IS NOT NULL)"""

_LABELLED_PREDICTIONS = f"""(
    SELECT *, {UTC_DAY} AS utc_day, {period_start(3600)} AS hour_start
    FROM {_PREDICTIONS} JOIN {LABELLED_BARS} USING (symbol, system_time) WHERE r IS NOT NULL)"""

_METRICS = ("precision", "recall", "f1")
_ACCOUNT_WINDOW = "PARTITION BY model_name, symbol ORDER BY entry_time"


def class_metrics(keys: str) -> str:
    """Build a subquery of counts and metrics for labelled predictions, by `keys` and class `label`."""
    return f"""(
    SELECT {keys}, label, {class_name("label")} AS class_name, count(*) AS n_scores,
        count(*) FILTER (target = label) AS support,
        count(*) FILTER (prediction = label) AS n_predicted,
        count(*) FILTER (prediction = label AND target = label) AS n_correct,
        coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision,
        coalesce(n_correct / nullif(support, 0), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        avg((prediction = target)::INTEGER) AS accuracy
    FROM (SELECT *, unnest([-1, 0, 1]) AS label FROM {_LABELLED_PREDICTIONS}) GROUP BY {keys}, label)"""


PREDICTION_RECORDS = f"""
SELECT model_name, symbol, system_time,
    replace(strftime({UTC_TIME}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS iso_time,
    prediction, {class_name("prediction")} AS prediction_name, confidence,
    confidence >= 6e-1 AS above_threshold
FROM {_PREDICTIONS}"""

TRADE_SIGNALS = f"""
SELECT model_name, symbol, system_time,
    CASE WHEN confidence >= 6e-1 THEN prediction ELSE 0 END AS signal,
    confidence < 6e-1 AND prediction <> 0 AS suppressed
FROM {_PREDICTIONS}"""

CONFUSION_COUNTS = f"""
SELECT model_name, (cell // 3 - 1)::INTEGER AS target, (cell % 3 - 1)::INTEGER AS prediction,
    count(*) FILTER (cell = own_cell) AS n_scores
FROM (SELECT model_name, 3 * target + prediction + 4 AS own_cell, unnest(range(9)) AS cell
    FROM {_LABELLED_PREDICTIONS})
GROUP BY model_name, cell"""

CLASS_REPORT = f"""
WITH classes AS {class_metrics("model_name")}
SELECT model_name, class_name AS entry, precision, recall, f1, support, accuracy FROM classes
UNION ALL
SELECT model_name, 'macro avg', {each("avg({0})", _METRICS)}, n_scores, accuracy
FROM classes GROUP BY model_name, n_scores, accuracy
UNION ALL
SELECT model_name, 'weighted avg', {each("sum({0} * support) / n_scores", _METRICS)}, n_scores,
    accuracy
FROM classes GROUP BY model_name, n_scores, accuracy"""

_BY_DIRECTION = "max({0}) FILTER (label = 1) AS {0}_bullish, max({0}) FILTER (label = -1) AS {0}_bearish"

DIRECTIONAL_METRICS = f"""
SELECT model_name, symbol, n_scores, {each(_BY_DIRECTION, _METRICS)}, accuracy
FROM {class_metrics("model_name, symbol")} GROUP BY ALL"""

LOW_PRECISION_DAYS = f"""
SELECT model_name, symbol, utc_day, class_name, n_predicted, n_correct, precision
FROM {class_metrics("model_name, symbol, utc_day")} WHERE label <> 0 AND precision < 0.5"""

THRESHOLD_SWEEP = f"""
SELECT model_name, threshold_pct, direction, count(*) FILTER (signalled) AS n_signals,
    count(*) FILTER (signalled AND target = direction) AS n_correct,
    coalesce(n_correct / nullif(n_signals, 0), 0) AS precision,
    coalesce(n_correct / nullif(count(*) FILTER (target = direction), 0), 0) AS recall
FROM (
    SELECT *, prediction = direction AND confidence >= threshold_pct / 1e2 AS signalled
    FROM (
        SELECT *, unnest([-1, 1]) AS direction
        FROM (SELECT *, unnest(range(35, 100, 5))::INTEGER AS threshold_pct FROM {_LABELLED_PREDICTIONS})))
GROUP BY model_name, threshold_pct, direction"""

REALISED_RETURNS = f"""
SELECT model_name, symbol, prediction AS signal, count(*) AS n_signals,
    count(*) FILTER (target = prediction) AS n_correct,
    count(*) FILTER (target = -prediction) AS n_opposite,
    avg(prediction * r * 1e4) AS mean_gain_bps, min(prediction * r * 1e4) + 0 AS worst_gain_bps
FROM {_LABELLED_PREDICTIONS} WHERE prediction <> 0 AND confidence >= 6e-1 GROUP BY ALL"""

TRADES = f"""
WITH RECURSIVE held AS (
    SELECT symbol, system_time, lead(system_time, 5) OVER w AS exit_time, {forward_return(5)} AS r,
        5000 * (spread + lead(spread, 5) OVER w) / nullif(mid_price, 0) AS cost_bps
    FROM {BARS} WINDOW w AS ({SYMBOL_TIME_WINDOW})),
signals AS (
    SELECT model_name, symbol, system_time AS entry_time, exit_time, prediction AS side,
        10000 * side * r AS gross_bps, gross_bps - cost_bps AS net_bps
    FROM {_PREDICTIONS} JOIN held USING (symbol, system_time)
    WHERE side <> 0 AND confidence >= 6e-1 AND isfinite(net_bps)),
linked AS MATERIALIZED (
    SELECT s.*, n.entry_time AS next_entry FROM signals s ASOF LEFT JOIN signals n
    ON s.model_name = n.model_name AND s.symbol = n.symbol AND s.exit_time <= n.entry_time),
trades AS (
    FROM linked QUALIFY entry_time = min(entry_time) OVER (PARTITION BY model_name, symbol)
    UNION ALL
    SELECT n.* FROM trades t JOIN linked n
    ON t.model_name = n.model_name AND t.symbol = n.symbol AND t.next_entry = n.entry_time)
SELECT *, greatest(max(equity_bps) OVER ({_ACCOUNT_WINDOW}), 0) - equity_bps AS drawdown_bps
FROM (SELECT * EXCLUDE (next_entry), sum(net_bps) OVER ({_ACCOUNT_WINDOW}) AS equity_bps FROM trades)"""

CALIBRATION = f"""
SELECT model_name, prediction,
    least(greatest(floor(confidence * 10), 0), 9)::INTEGER AS confidence_bin, count(*) AS n_scores,
    avg(confidence) AS mean_confidence, avg((prediction = target)::INTEGER) AS hit_rate
FROM {_LABELLED_PREDICTIONS} GROUP BY ALL"""

HEAD_TO_HEAD = f"""
WITH judged AS (SELECT *, prediction = target AS is_right FROM {_LABELLED_PREDICTIONS})
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_bars,
    count(*) FILTER (a.prediction = b.prediction) AS n_agree,
    count(*) FILTER (a.is_right AND b.is_right) AS n_both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a_right,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS n_only_b_right
FROM judged AS a JOIN judged AS b USING (symbol, system_time)
WHERE a.model_name < b.model_name GROUP BY ALL"""

INPUT_DRIFT = f"""
WITH inputs AS (
    UNPIVOT (
        SELECT utc_day, {INPUTS} FROM (
            SELECT NULL::DATE AS utc_day, * FROM {LABELLED_BARS}
            UNION ALL
            SELECT {UTC_DAY}, * FROM {with_inputs_and_target(first_deliveries("bar_feed"))})
        WHERE {HAS_ALL_INPUTS})
    ON {INPUTS} INTO NAME feature VALUE value),
deciles AS (
    SELECT feature, [{quantile("k", 10)} FOR k IN range(1, 10)] AS edges
    FROM {sorted_values("(FROM inputs WHERE utc_day IS NULL)", "value", "feature")}),
shares AS (
    SELECT utc_day, feature, bin, count(*) AS n_bars,
        (count(*) FILTER (own_bin = bin) + 5e-1) / (count(*) + 5) AS share
    FROM (
        SELECT *, len([edge FOR edge IN edges IF edge < value]) AS own_bin, unnest(range(10)) AS bin
        FROM inputs JOIN deciles USING (feature))
    GROUP BY ALL)
SELECT a.utc_day, feature, a.n_bars,
    sum((a.share - e.share) * ln(a.share / e.share)) AS stability_index,
    stability_index > 0.25 AS has_drifted
FROM shares AS a JOIN shares AS e USING (feature, bin)
WHERE a.utc_day IS NOT NULL AND e.utc_day IS NULL GROUP BY a.utc_day, feature, a.n_bars"""
