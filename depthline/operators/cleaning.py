"""Deduplicate and validate raw records to get one row per instrument and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.functions.book import best_quotes, is_valid_book
from depthline.functions.numeric import exact_col, finite_column, nullify_non_finite
from depthline.operators.checks import require_columns
from depthline.operators.series import (
    CHUNK,
    estimate_chunk_boundaries,
    with_row_position,
    with_chunk_id,
)
from depthline.schema import BAR_COLUMNS, BAR_KEY, QUOTE_COLUMNS, SEQ, SYMBOL, TIME


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Keep the first row for each key, as sorted by `order_by`.

    Spark also applies the limit before the shuffle, so even a heavily duplicated key shuffles
    only one row per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def get_latest_versions(snapshots: DataFrame) -> DataFrame:
    """Return the snapshot with the highest `seq` per instrument and non-null timestamp.

    `seq` can be any type that sorts in arrival order, including a struct.
    """
    timestamped = snapshots.filter(F.col(TIME).isNotNull())
    # Timestamps have higher cardinality than symbols, so sorting on them first is cheaper.
    return deduplicate_by_key(timestamped, [TIME, SYMBOL], F.desc(SEQ))


def extract_quote_versions(snapshots: DataFrame, precision: str = "float") -> DataFrame:
    """Select the key, `seq` and best quotes of each timestamped snapshot. Supports streaming."""
    quotes = require_columns(snapshots).withColumns(best_quotes(precision))
    return quotes.filter(F.col(TIME).isNotNull()).select(*BAR_KEY, SEQ, *QUOTE_COLUMNS)


def get_valid_versions(quotes: DataFrame) -> DataFrame:
    """Return the latest version of each snapshot if its best quotes form a valid book.

    Deduplication runs before validation. A correction that is crossed, locked or missing a price
    therefore drops that timestamp rather than falling back to the previous version.
    """
    return get_latest_versions(quotes).filter(is_valid_book())


def clean_snapshots(snapshots: DataFrame, precision: str = "float") -> DataFrame:
    """Add best quotes to raw snapshots and apply `get_valid_versions`, keeping all columns."""
    sanitized = nullify_non_finite(require_columns(snapshots))
    return get_valid_versions(sanitized.withColumns(best_quotes(precision)))


def rank_latest_versions(snapshots: DataFrame) -> DataFrame:
    """Return the rows of `get_latest_versions` with a version count and a 1-based time rank."""
    timestamped = snapshots.filter(F.col(TIME).isNotNull())
    payload = F.struct(
        *(exact_col(name) for name in timestamped.columns if name not in BAR_KEY)
    )
    versions = timestamped.groupBy(*BAR_KEY).agg(
        F.count("*").alias("n_versions"), F.max_by(payload, SEQ).alias("last")
    )
    order = F.unix_micros(TIME)
    ranked = with_row_position(
        with_chunk_id(versions, order, estimate_chunk_boundaries(timestamped, order)),
        CHUNK,
    )
    return nullify_non_finite(
        ranked.select(
            *BAR_KEY, F.col("position").alias("time_rank"), "n_versions", "last.*"
        )
    )


def normalize_bars(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each bar's key and features, casting features to double with NaN/infinity as null."""
    require_columns(bars, (*BAR_KEY, *BAR_COLUMNS))
    features = [finite_column(name).alias(name) for name in BAR_COLUMNS]
    return bars.select(*BAR_KEY, *features, *extra_columns)


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Keep the lowest `seq` per instrument and timestamp: the live bar a predictor saw first."""
    return deduplicate_by_key(normalize_bars(feed, SEQ), BAR_KEY, F.asc(SEQ)).drop(SEQ)
