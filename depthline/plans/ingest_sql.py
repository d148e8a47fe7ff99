"""DuckDB SQL equivalents of the queries in `plans.ingest`."""

from depthline.plans.common_sql import (
    FINITE_SNAPSHOTS,
    SYMBOL_TIME_WINDOW,
    VALID_SNAPSHOTS,
    each,
    finite_or_null,
    deduplicated_valid_snapshots,
    period_start,
    with_best_quotes,
)
from depthline.schema import REQUIRED_COLUMNS

_MINUTE = period_start(60)
_NUMERIC_COLUMNS = (*REQUIRED_COLUMNS[1:], "bids_notional_1", "asks_notional_1")
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?"

_FIELDS = """[
    CASE WHEN starts_with(field, '"')
        THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"') ELSE field END
    FOR field IN regexp_extract_all(',' || {0}, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)]"""

_FILES = rf"""(
    SELECT *,
        [name FOR name IN {sorted(REQUIRED_COLUMNS)} IF NOT list_contains(header, name)] AS absent
    FROM (
        SELECT *, {_FIELDS.format("coalesce(lines[1], '')")} AS header
        FROM (
            SELECT file_id, path, symbol, ends_with(path, '.csv') AS is_csv,
                [line FOR line IN regexp_split_to_array(content, '\r?\n|\r$')
                    IF regexp_matches(line, '\S')] AS lines
            FROM snapshot_files)))"""

_FIELD = "fields[list_position(header, '{0}')]"

CSV_SNAPSHOTS = rf"""
SELECT file_id, TRY_CAST(fields[1] AS BIGINT) AS row_index, symbol,
    TRY_CAST(CASE
        WHEN regexp_full_match(stamp, '{_LOCAL_TIME_PATTERN}') THEN stamp || 'Z'
        WHEN regexp_full_match(stamp, '{_LOCAL_TIME_PATTERN}(Z|[+-]\d\d(:?\d\d)?)') THEN stamp
    END AS TIMESTAMPTZ) AS system_time,
    {each(finite_or_null(f"TRY_CAST({_FIELD} AS DOUBLE)") + " AS {0}", _NUMERIC_COLUMNS)},
    nullif({_FIELD.format("feed_note")}, '') AS feed_note
FROM (
    SELECT *, {_FIELDS.format("line")} AS fields, trim({_FIELD.format("system_time")}) AS stamp
    FROM (
        SELECT file_id, symbol, header, unnest(lines[2:]) AS line
        FROM {_FILES} WHERE is_csv AND len(absent) = 0))"""

FILE_VALIDATION_RESULTS = f"""
SELECT file_id, path,
    CASE WHEN NOT is_csv THEN 'unsupported_format' WHEN len(lines) < 2 THEN 'empty'
        WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
    CASE WHEN is_csv THEN coalesce(array_to_string(absent, ','), '') END AS missing_columns,
    CASE WHEN is_csv THEN greatest(len(lines) - 1, 0) END AS n_rows
FROM {_FILES}"""

ROWS_PER_SOURCE = f"""
SELECT source_format, symbol, count(*) AS n_rows, count(*) - count(system_time) AS n_untimed,
    min(system_time) AS first_time, max(system_time) AS last_time, avg(midpoint) AS mean_midpoint
FROM (
    SELECT 'csv' AS source_format, symbol, system_time, midpoint FROM ({CSV_SNAPSHOTS})
    UNION ALL
    SELECT 'parquet', symbol, system_time, {finite_or_null("midpoint")} FROM book_ticks)
GROUP BY ALL"""

RANKED_VERSIONS = f"""
SELECT symbol, system_time, row_number() OVER ({SYMBOL_TIME_WINDOW}) AS time_rank,
    * EXCLUDE (symbol, system_time)
FROM (
    SELECT count(*) OVER (PARTITION BY symbol, system_time) AS n_versions, *
    FROM {FINITE_SNAPSHOTS} WHERE system_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, system_time ORDER BY seq DESC) = 1)"""

CLEANING_ROW_COUNTS = f"""
SELECT symbol, n_loaded, n_timed, n_deduped,
    {each("coalesce({0}, 0) AS {0}", ["n_valid", "n_observed_bars", "n_bars"])},
    cleaned.n_valid IS NULL AS empty_after_clean
FROM (
    SELECT symbol, count(*) AS n_loaded, count(system_time) AS n_timed,
        count(DISTINCT system_time) AS n_deduped
    FROM book_snapshots GROUP BY symbol)
LEFT JOIN (
    SELECT symbol, count(*) AS n_valid, count(DISTINCT {_MINUTE}) AS n_observed_bars,
        (epoch_us(max({_MINUTE})) - epoch_us(min({_MINUTE}))) // 60000000 + 1 AS n_bars
    FROM {VALID_SNAPSHOTS} GROUP BY symbol) AS cleaned USING (symbol)"""

REJECTED_SNAPSHOTS = f"""
SELECT seq, reason, symbol, system_time, count(*) AS n_rows
FROM (
    SELECT *, CASE
        WHEN system_time IS NULL THEN 'no_time'
        WHEN seq < max(seq) OVER (PARTITION BY symbol, system_time) THEN 'superseded'
        WHEN row_number() OVER (PARTITION BY seq) > 1 THEN 'repeat'
        WHEN bid_price_1 IS NULL OR ask_price_1 IS NULL THEN 'no_price'
        WHEN ask_price_1 < bid_price_1 THEN 'crossed'
        WHEN ask_price_1 = bid_price_1 THEN 'locked' END AS reason
    FROM {with_best_quotes("book_snapshots")})
WHERE reason IS NOT NULL GROUP BY ALL"""

SINGLE_PRECISION_LOSS = f"""
SELECT symbol, count(*) AS n_valid, count(*) FILTER (narrow = 0) AS n_lost,
    avg(abs(narrow - wide) / wide) AS mean_error, max(abs(narrow - wide) / wide) AS max_error
FROM (
    SELECT symbol, ask_price_1 - bid_price_1 AS wide,
        TRY_CAST(ask_price_1 AS FLOAT)::DOUBLE - TRY_CAST(bid_price_1 AS FLOAT)::DOUBLE AS narrow
    FROM {deduplicated_valid_snapshots("book_snapshots", kind="DOUBLE")})
GROUP BY symbol"""

LATENESS_PROFILE = """
SELECT symbol, count(*) AS n_rows, count(*) FILTER (delay > 0) AS n_late,
    count(*) FILTER (delay > 60000000) AS n_over_minute,
    count(*) FILTER (delay > 600000000) AS n_over_ten_minutes, max(delay) AS max_delay_us
FROM (
    SELECT symbol, max(micros) OVER (PARTITION BY symbol ORDER BY seq) - micros AS delay
    FROM (
        SELECT DISTINCT symbol, seq, epoch_us(system_time) AS micros
        FROM book_snapshots WHERE system_time IS NOT NULL))
GROUP BY symbol"""

FEED_GAPS = f"""
SELECT symbol, gap_start, gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS n_minutes,
    (SELECT count(DISTINCT system_time) FROM book_snapshots AS sent
        WHERE sent.symbol = gaps.symbol AND system_time >= gap_start AND system_time < gap_end
    ) AS n_rejected,
    carried_mid
FROM (
    SELECT symbol, carried_mid, bar + INTERVAL 1 MINUTE AS gap_start,
        lead(bar) OVER (PARTITION BY symbol ORDER BY bar) AS gap_end
    FROM (
        SELECT symbol, {_MINUTE} AS bar,
            arg_max((bid_price_1::DOUBLE + ask_price_1::DOUBLE) / 2, system_time) AS carried_mid
        FROM {VALID_SNAPSHOTS} GROUP BY ALL)) AS gaps
WHERE gap_end > gap_start"""

BAR_DELIVERY_REPORT = f"""
SELECT symbol, count(*) AS n_bars, count(*) FILTER (n_versions > 1) AS n_revised,
    count(*) FILTER (delay > 600000000) AS n_too_late,
    (epoch_us(max(bar)) - epoch_us(min(bar))) // 60000000 + 1 - count(DISTINCT bar) AS n_missing,
    max(delay) AS max_delay_us
FROM (
    SELECT symbol, {_MINUTE} AS bar, count(DISTINCT seq) AS n_versions,
        epoch_us(min(received_at)) - epoch_us(system_time) AS delay
    FROM bar_feed GROUP BY symbol, system_time)
GROUP BY symbol"""
