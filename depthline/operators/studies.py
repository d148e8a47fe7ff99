"""Measure the relationship between order-book imbalance and forward returns."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.functions.direction import price_return
from depthline.functions.numeric import (
    BPS_PER_UNIT,
    correlation,
    pair_count,
    rounded_bps,
)
from depthline.operators.cleaning import normalize_bars
from depthline.operators.dataset import with_returns
from depthline.operators.joins import join_lookup
from depthline.operators.quantiles import (
    compute_approx_quantiles,
    compute_exact_quantiles,
)
from depthline.operators.series import with_offsets
from depthline.schema import (
    BAR_KEY,
    DAY,
    QUINTILE_NAMES,
    SYMBOL,
    TIME,
    lead_name,
    return_name,
)
from depthline.sources.workspace import stage

# Horizons, in bars, for the correlations and for the mean return per quintile.
STUDY_HORIZONS = (1, 5, 10)
QUINTILE_HORIZON = 5

N_BUCKETS = len(QUINTILE_NAMES)
EDGE_QUANTILES = tuple(Fraction(k, N_BUCKETS) for k in range(N_BUCKETS + 1))


def assign_imbalance_quintiles(bars: DataFrame) -> DataFrame:
    """Assign each bar its per-instrument imbalance quintile, as `bucket` and `bucket_name`.

    Equal values share a bucket. An instrument with duplicate edges cannot form five buckets, so
    its bars get a null bucket and `edges_distinct` is false.
    """
    bucketed = _with_symbol_quintile(_select_imbalance(bars), bars)
    return bucketed.select(*BAR_KEY, "edges_distinct", "bucket", _bucket_name())


def compute_return_study(
    bars: DataFrame, horizons: Sequence[int] = STUDY_HORIZONS
) -> DataFrame:
    """Compute each instrument's imbalance-return correlations and mean return per quintile."""
    returns = with_returns(
        bars, sorted({*horizons, QUINTILE_HORIZON}), keep=["imbalance"]
    )
    correlations = [
        correlation(F.col("imbalance"), F.col(return_name(horizon))).alias(
            f"corr_{horizon}"
        )
        for horizon in horizons
    ]

    def mean_return(bucket: int, name: str) -> Column:
        bucket_return = F.when(
            F.col("bucket") == bucket, F.col(return_name(QUINTILE_HORIZON))
        )
        return rounded_bps(F.avg(bucket_return)).alias("bps_" + name.replace(" ", "_"))

    means = [mean_return(bucket, name) for bucket, name in enumerate(QUINTILE_NAMES)]
    return (
        _with_symbol_quintile(returns, bars)
        .groupBy(SYMBOL)
        .agg(*correlations, F.max("edges_distinct").alias("edges_distinct"), *means)
    )


def compute_pooled_quintile_returns(
    bars: DataFrame, horizons: Sequence[int] = STUDY_HORIZONS
) -> DataFrame:
    """Compute mean returns per exact pooled imbalance quintile; empty if edges are duplicated."""
    quantile_row = compute_exact_quantiles(
        _select_imbalance(bars), [], "imbalance", EDGE_QUANTILES
    ).first()
    edges = quantile_row.quantiles if quantile_row else [0.0] * len(EDGE_QUANTILES)
    means = [rounded_bps(F.avg(return_name(h))).alias(f"bps_{h}") for h in horizons]
    buckets = (
        with_returns(bars, horizons, keep=["imbalance"])
        .filter(F.col("imbalance").isNotNull() & F.lit(len(set(edges)) == len(edges)))
        .groupBy(_bucket_index(F.lit(edges)).alias("bucket"))
        .agg(F.count("*").alias("n_bars"), *means)
    )
    return buckets.select(
        "bucket",
        _bucket_name(),
        F.get(F.lit(edges), "bucket").alias("lower_edge"),
        F.get(F.lit(edges), F.col("bucket") + 1).alias("upper_edge"),
        *buckets.columns[1:],
    )


def estimate_quintile_returns(
    bars: DataFrame, horizon: int = QUINTILE_HORIZON
) -> DataFrame:
    """Estimate pooled imbalance quintile edges in one pass, then compute exact mean returns."""
    pooled = _select_imbalance(bars)
    quantile_row = compute_approx_quantiles(
        pooled, [], "imbalance", EDGE_QUANTILES
    ).first()
    edges = quantile_row.quantiles if quantile_row else [0.0] * len(EDGE_QUANTILES)

    def summarize_bucket(bucket: int) -> Column:
        in_bucket = F.col("bucket") == bucket
        mean = F.avg(F.when(in_bucket, F.col(return_name(horizon))))
        return F.struct(
            F.lit(bucket).alias("bucket"),
            F.lit(edges[bucket + 1]).alias("upper_edge"),
            F.count_if(in_bucket).alias("n_bars"),
            (mean * BPS_PER_UNIT).alias("mean_return_bps"),
        )

    return (
        with_returns(bars, [horizon], keep=["imbalance"])
        .withColumn("bucket", _bucket_index(F.lit(edges)))
        .agg(F.array(*map(summarize_bucket, range(N_BUCKETS))).alias("buckets"))
        .filter(F.lit(quantile_row is not None))
        .select(F.inline("buckets"))
    )


def estimate_quintile_edges(df: DataFrame) -> DataFrame:
    """Estimate the four inner quintile edges of each instrument's imbalance in one pass."""
    edges = compute_approx_quantiles(df, [SYMBOL], "imbalance", EDGE_QUANTILES[1:-1])
    return edges.select(
        SYMBOL, "n_values", F.posexplode("quantiles").alias("k", "edge")
    ).select(SYMBOL, (F.col("k") + 1).alias("edge_no"), "n_values", "edge")


def compute_daily_correlation(
    bars: DataFrame, horizons: Sequence[int] = STUDY_HORIZONS
) -> DataFrame:
    """Correlate imbalance with forward returns per instrument, UTC day and horizon."""
    return _correlation_by_horizon(bars, horizons, [SYMBOL, DAY])


def compute_signal_decay(bars: DataFrame, max_horizon: int = 60) -> DataFrame:
    """Compute the pooled imbalance-return correlation at every horizon up to `max_horizon`."""
    correlations = _correlation_by_horizon(bars, range(1, max_horizon + 1), [])
    horizons = bars.sparkSession.range(1, max_horizon + 1, numPartitions=1)
    return (
        horizons.select(F.col("id").cast("int").alias("horizon"))
        .join(correlations, "horizon", "left")
        .fillna({"n_pairs": 0})
    )


def compute_weighted_mid_accuracy(bars: DataFrame) -> DataFrame:
    """Compare the weighted mid and plain mid as forecasts of the next bar's mid, per instrument.

    Errors are mean absolute errors in basis points. `hit_rate` is the weighted mid's directional
    accuracy over the `n_moves` bars where both the predicted and actual returns are non-zero.
    """
    mid = F.col("mid_price")
    returns = {
        "lean": price_return(mid, F.col("weighted_mid")),
        "move": price_return(mid, F.col(lead_name("mid_price", 1))),
    }
    predicted, actual = map(F.col, returns)
    is_hit = F.when(predicted * actual != 0, predicted * actual > 0)
    return (
        with_offsets(
            bars.select(*BAR_KEY, "mid_price", "weighted_mid"), leads={"mid_price": [1]}
        )
        .withColumns(returns)
        .dropna(subset=list(returns))
        .groupBy(SYMBOL)
        .agg(
            F.count("*").alias("n_bars"),
            (F.avg(F.abs(actual)) * BPS_PER_UNIT).alias("mid_error_bps"),
            (F.avg(F.abs(actual - predicted)) * BPS_PER_UNIT).alias(
                "weighted_mid_error_bps"
            ),
            F.count(is_hit).alias("n_moves"),
            F.avg(is_hit.cast("int")).alias("hit_rate"),
        )
    )


def _correlation_by_horizon(
    bars: DataFrame, horizons: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    projected = normalize_bars(bars).select(*BAR_KEY, "mid_price", "imbalance")
    future_mids = F.array(*(lead_name("mid_price", horizon) for horizon in horizons))
    imbalance = F.col("imbalance")
    future_return = F.col("future_return")
    return (
        with_offsets(projected, leads={"mid_price": horizons})
        .select(
            *keys,
            "mid_price",
            "imbalance",
            F.posexplode(future_mids).alias("horizon", "later"),
        )
        .withColumn("future_return", price_return(F.col("mid_price"), F.col("later")))
        .groupBy(*keys, "horizon")
        .agg(
            pair_count(imbalance, future_return).alias("n_pairs"),
            correlation(imbalance, future_return).alias("correlation"),
        )
        .withColumn("horizon", F.get(F.lit(list(horizons)), "horizon"))
    )


def _select_imbalance(bars: DataFrame) -> DataFrame:
    return normalize_bars(bars).select(*BAR_KEY, "imbalance")


def _with_symbol_quintile(df: DataFrame, bars: DataFrame) -> DataFrame:
    edges = compute_exact_quantiles(
        _select_imbalance(bars), [SYMBOL], "imbalance", EDGE_QUANTILES
    )
    valid_edges = edges.filter(
        F.size(F.array_distinct("quantiles")) == len(EDGE_QUANTILES)
    )
    return join_lookup(
        df, stage(valid_edges, "edges"), [SYMBOL], TIME, "left"
    ).withColumns(
        {
            "edges_distinct": F.col("quantiles").isNotNull(),
            "bucket": _bucket_index(F.col("quantiles")),
        }
    )


def _bucket_index(edges: Column) -> Column:
    """Count the inner edges strictly below the imbalance; null if either input is null."""
    return sum((edges[k] < F.col("imbalance")).cast("int") for k in range(1, N_BUCKETS))


def _bucket_name() -> Column:
    return F.get(F.lit(list(QUINTILE_NAMES)), "bucket").alias("bucket_name")
