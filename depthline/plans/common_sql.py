"""Pieces from which the DuckDB statements of the queries are put together.

The statements expect the tables as views under their own names.
"""

from collections.abc import Iterable

QUOTES = ("bid_price_1", "ask_price_1", "bid_qty_1", "ask_qty_1")

RAW_NUMERIC_COLUMNS = (
    "midpoint",
    "spread",
    "bids_distance_0",
    "asks_distance_0",
    "bids_notional_0",
    "asks_notional_0",
    "bids_distance_1",
    "asks_distance_1",
    "bids_notional_1",
    "asks_notional_1",
)

INPUT_NAMES = (
    "imbalance_delta_1",
    "imbalance_delta_3",
    "imbalance_delta_5",
    "rel_spread",
    "imbalance_lag_1",
    "imbalance_lag_2",
    "imbalance_lag_3",
    "z_score_lag_1",
    "z_score_lag_2",
    "z_score_lag_3",
)
INPUTS = ", ".join(INPUT_NAMES)
HAS_ALL_INPUTS = " AND ".join(f"{name} IS NOT NULL" for name in INPUT_NAMES)

SYMBOL_TIME_WINDOW = "PARTITION BY symbol ORDER BY system_time"
UTC_TIME = "make_timestamp(epoch_us(system_time))"
UTC_DAY = f"CAST({UTC_TIME} AS DATE)"
PRESSURE = (
    "CASE WHEN imbalance > 0 THEN 'buy' WHEN imbalance < 0 THEN 'sell' ELSE 'none' END"
)
BAND = (
    "CASE WHEN z_score > 2 THEN 'high' WHEN z_score < -2 THEN 'low' ELSE 'normal' END"
)


def finite_or_null(value: str) -> str:
    """The value, with NaN and infinity as null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def each(template: str, names: Iterable[object]) -> str:
    """The template filled in with each name, as a list of select items."""
    return ", ".join(template.format(name) for name in names)


def class_name(direction: str) -> str:
    """The name of a direction."""
    return f"['Bearish', 'Neutral', 'Bullish'][{direction} + 2]"


def period_start(seconds: int, origin: str = "0") -> str:
    """The start of the period that holds `system_time`, on a grid through `origin`."""
    step = seconds * 1_000_000
    into_period = f"((epoch_us(system_time) - {origin}) % {step} + {step}) % {step}"
    return f"(system_time - to_microseconds({into_period}))"


def quantile(numerator: int | str, denominator: int) -> str:
    """The interpolated quantile of the list `sorted`."""
    scaled = f"((len(sorted) - 1) * {numerator})"
    lower = f"sorted[{scaled} // {denominator} + 1]"
    upper = f"sorted[({scaled} + {denominator - 1}) // {denominator} + 1]"
    return f"{lower} + ({upper} - {lower}) * ({scaled} % {denominator} / {denominator})"


def sorted_values(rows: str, column: str, keys: str) -> str:
    """Per key, the values of a column as the list `sorted`."""
    return f"""(
    SELECT {keys}, list({column} + 0 ORDER BY {column}) AS sorted
    FROM {rows} WHERE {column} IS NOT NULL GROUP BY ALL)"""


def with_best_quotes(snapshots: str, kind: str = "FLOAT") -> str:
    """Snapshots with their best quotes."""
    return f"""(
    SELECT *,
        {finite_or_null(f"TRY_CAST(midpoint * (1 + bids_distance_0) AS {kind})")} AS bid_price_1,
        {finite_or_null(f"TRY_CAST(midpoint * (1 + asks_distance_0) AS {kind})")} AS ask_price_1,
        {finite_or_null(f"TRY_CAST(bids_notional_0 AS {kind})")} AS bid_qty_1,
        {finite_or_null(f"TRY_CAST(asks_notional_0 AS {kind})")} AS ask_qty_1
    FROM {snapshots})"""


def deduplicated_valid_snapshots(
    snapshots: str, newest_first: str = "seq DESC", kind: str = "FLOAT"
) -> str:
    """The last version of each snapshot, if its book is valid."""
    return f"""(
    SELECT * FROM {with_best_quotes(snapshots, kind)}
    WHERE system_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, system_time ORDER BY {newest_first}) = 1
        AND ask_price_1 > bid_price_1)"""


def grid(rows: str, seconds: int = 60, columns: Iterable[str] = QUOTES) -> str:
    """Gap-free bars in which each column has its latest value from before the bar's end."""
    first_midnight = (
        f"min(epoch_us(CAST({UTC_DAY} AS TIMESTAMP))) OVER (PARTITION BY symbol)"
    )
    return f"""(
    WITH placed AS (SELECT *, {period_start(seconds, first_midnight)} AS bar FROM {rows}),
    observed AS (
        SELECT symbol, bar, max(system_time) AS quote_time,
            {each("arg_max({0}, system_time) FILTER ({0} IS NOT NULL) AS {0}", columns)}
        FROM placed GROUP BY symbol, bar),
    every_bar AS (
        SELECT symbol, unnest(generate_series(min(bar), max(bar), to_seconds({seconds}))) AS bar
        FROM placed GROUP BY symbol)
    SELECT symbol, bar AS system_time, observed.quote_time IS NULL AS is_filled,
        {each("last_value({0} IGNORE NULLS) OVER so_far AS {0}", ["quote_time", *columns])}
    FROM every_bar LEFT JOIN observed USING (symbol, bar)
    WINDOW so_far AS (PARTITION BY symbol ORDER BY bar))"""


def microstructure(rows: str) -> str:
    """Rows of best quotes that have no `spread`, with mid, spread, imbalance and weighted mid."""
    bid, ask, bid_size, ask_size = (f"CAST({name} AS DOUBLE)" for name in QUOTES)
    depth = f"nullif({bid_size} + {ask_size}, 0)"
    return f"""(
    SELECT *, ({bid} + {ask}) / 2 AS mid_price, {ask} - {bid} AS spread,
        ({bid_size} - {ask_size}) / {depth} AS imbalance,
        ({bid} * {ask_size} + {ask} * {bid_size}) / {depth} AS weighted_mid
    FROM {rows})"""


def rolling(rows: str, window: int) -> str:
    """Rolling statistics of the mid price, each from the full list of its window."""
    return f"""(
    SELECT * EXCLUDE (offsets), mid_price + list_avg(offsets) AS rolling_mean,
        list_stddev_samp(offsets) AS rolling_std,
        CASE WHEN rolling_std > 0 THEN -list_avg(offsets) / rolling_std ELSE 0 END AS z_score
    FROM (
        SELECT * EXCLUDE (mids), [mid - mid_price FOR mid IN mids] AS offsets
        FROM (
            SELECT *, list(mid_price) OVER ({SYMBOL_TIME_WINDOW} ROWS {window - 1} PRECEDING) AS mids
            FROM {rows})))"""


def feature_bars(rows: str, seconds: int = 60, window: int = 200) -> str:
    """Feature bars of valid snapshots."""
    return rolling(microstructure(grid(rows, seconds)), window)


def normalized_bars(bars: str) -> str:
    """Bars with their features in double."""
    features = each(
        finite_or_null("CAST({0} AS DOUBLE)") + " AS {0}",
        ["mid_price", "spread", "imbalance", "z_score"],
    )
    return f"(SELECT symbol, system_time, {features} FROM {bars})"


def forward_return(horizon: int | str, order: str = SYMBOL_TIME_WINDOW) -> str:
    """A bar's return over the next `horizon` bars."""
    return finite_or_null(
        f"lead(mid_price, {horizon}) OVER ({order}) / nullif(mid_price, 0) - 1"
    )


def with_inputs_and_target(bars: str) -> str:
    """Tidy bars with the ten model inputs, the 5-bar return `r`, `target` and their `position`."""
    return f"""(
    SELECT *,
        CASE WHEN r > 2e-4 THEN 1 WHEN r < -2e-4 THEN -1 WHEN r IS NOT NULL THEN 0 END AS target
    FROM (
        SELECT *, {forward_return(5)} AS r, row_number() OVER w AS position,
            {each("imbalance - lag(imbalance, {0}) OVER w AS imbalance_delta_{0}", [1, 3, 5])},
            spread / nullif(mid_price, 0) AS rel_spread,
            {each("lag(imbalance, {0}) OVER w AS imbalance_lag_{0}", [1, 2, 3])},
            {each("lag(z_score, {0}) OVER w AS z_score_lag_{0}", [1, 2, 3])}
        FROM {bars} WINDOW w AS ({SYMBOL_TIME_WINDOW})))"""


def first_deliveries(feed: str) -> str:
    """The tidy bars of a feed, each in its version with the lowest `seq`."""
    first = "row_number() OVER (PARTITION BY symbol, system_time ORDER BY seq) = 1"
    return normalized_bars(f"(SELECT * FROM {feed} QUALIFY {first})")


BARS = normalized_bars("feature_bars")
LABELLED_BARS = with_inputs_and_target(BARS)
VALID_SNAPSHOTS = deduplicated_valid_snapshots("book_snapshots")
FINITE_SNAPSHOTS = f"""(
    SELECT * REPLACE ({each(finite_or_null("{0}") + " AS {0}", RAW_NUMERIC_COLUMNS)}) FROM book_snapshots)"""
