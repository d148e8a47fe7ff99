"""Column names and class labels shared by every stage."""

SYMBOL = "symbol"
TIME = "system_time"
SEQ = "seq"
RECEIVED = "received_at"
DAY = "utc_day"
BAR_KEY = (SYMBOL, TIME)

# The columns that every raw capture must have.
REQUIRED_COLUMNS = (
    "system_time",
    "midpoint",
    "spread",
    "bids_distance_0",
    "asks_distance_0",
    "bids_notional_0",
    "asks_notional_0",
)

# Best bid and ask prices and their resting quantities.
QUOTE_COLUMNS = ("bid_price_1", "ask_price_1", "bid_qty_1", "ask_qty_1")

# Bar features used by studies, training and scoring.
BAR_COLUMNS = ("mid_price", "spread", "imbalance", "z_score")

# Price directions in ascending order, with their names and probability columns.
BEARISH, NEUTRAL, BULLISH = CLASSES = (-1, 0, 1)
CLASS_NAMES = {BEARISH: "Bearish", NEUTRAL: "Neutral", BULLISH: "Bullish"}
PROBABILITY_COLUMNS = ("p_bearish", "p_neutral", "p_bullish")
DIRECTIONS = (BEARISH, BULLISH)

# Imbalance quintiles from lowest to highest. The names describe rank, not sign.
QUINTILE_NAMES = ("very negative", "negative", "neutral", "positive", "very positive")


def lag_name(column: str, n_bars: int) -> str:
    """Return the column name for the value of `column` `n_bars` bars earlier."""
    return f"{column}_lag_{n_bars}"


def lead_name(column: str, n_bars: int) -> str:
    """Return the column name for the value of `column` `n_bars` bars later."""
    return f"{column}_lead_{n_bars}"


def return_name(horizon: int) -> str:
    """Return the column name for the forward return over `horizon` bars."""
    return f"future_return_{horizon}"
