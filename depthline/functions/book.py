"""Column expressions for top-of-book features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthline.functions.numeric import finite_or_null, safe_divide
from depthline.schema import QUOTE_COLUMNS


def best_quotes(precision: str = "float") -> dict[str, Column]:
    """Return the best bid and ask prices and sizes of a raw snapshot, cast to `precision`.

    Distances are signed fractions of the midpoint, so a bid distance is normally negative.
    The notional at the best price is used as its size.
    """
    midpoint = F.col("midpoint").cast("double")
    quotes = (
        midpoint * (1 + F.col("bids_distance_0").cast("double")),
        midpoint * (1 + F.col("asks_distance_0").cast("double")),
        F.col("bids_notional_0"),
        F.col("asks_notional_0"),
    )
    return {
        name: finite_or_null(quote.cast(precision))
        for name, quote in zip(QUOTE_COLUMNS, quotes)
    }


def is_valid_book() -> Column:
    """Return true if the ask is strictly above the bid, or null if a price is missing."""
    return F.col("ask_price_1") > F.col("bid_price_1")


def microstructure_features() -> dict[str, Column]:
    """Compute mid price, spread, imbalance and weighted mid from the best quotes, as doubles.

    Imbalance ranges from -1 (only asks) to 1 (only bids). The weighted mid weights each price by
    the opposite side's size, so it is closer to the side with less liquidity.
    """
    bid, ask, bid_size, ask_size = (
        F.col(name).cast("double") for name in QUOTE_COLUMNS
    )
    return {
        "mid_price": (bid + ask) / 2,
        "spread": ask - bid,
        "imbalance": safe_divide(bid_size - ask_size, bid_size + ask_size),
        "weighted_mid": safe_divide(
            bid * ask_size + ask * bid_size, bid_size + ask_size
        ),
    }


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or 0 if the standard deviation is zero or null."""
    return F.when(stddev > 0, F.try_divide(value - mean, stddev)).otherwise(0.0)


def pressure_side(imbalance: Column) -> Column:
    """Classify imbalance as "buy" if positive, "sell" if negative, otherwise "none"."""
    return F.when(imbalance > 0, "buy").when(imbalance < 0, "sell").otherwise("none")


def z_score_band(z: Column, threshold: float = 2.0) -> Column:
    """Classify a z-score as "high" above `threshold`, "low" below `-threshold`, else "normal"."""
    return F.when(z > threshold, "high").when(z < -threshold, "low").otherwise("normal")
