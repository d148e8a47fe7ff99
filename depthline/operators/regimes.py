"""Build market regime tables for the price, spread, book pressure and z-score charts."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthline.config import ModelConfig
from depthline.functions.book import pressure_side, z_score_band
from depthline.functions.clock import HOUR_MICROS, day_label, period_start
from depthline.functions.direction import price_return
from depthline.functions.numeric import BPS_PER_UNIT
from depthline.operators.cleaning import normalize_bars
from depthline.operators.dataset import with_target
from depthline.operators.episodes import find_state_runs
from depthline.operators.joins import join_lookup
from depthline.operators.quantiles import (
    compute_approx_quantiles,
    compute_exact_quantiles,
    interpolated_quantile,
)
from depthline.operators.series import full_partition_frame, with_day
from depthline.schema import BAR_KEY, CLASS_NAMES, DAY, SYMBOL, TIME
from depthline.sources.workspace import stage

# Cap the spread panel at this quantile so that a few outliers do not dominate its scale.
SPREAD_CAP_QUANTILE = Fraction(99, 100)


def build_regime_panels(bars: DataFrame) -> DataFrame:
    """Build per-bar data for the four panels: mid, capped spread, pressure and z-score band."""
    bars = normalize_bars(bars)
    caps = compute_exact_quantiles(
        bars.select(*BAR_KEY, "spread"), [SYMBOL], "spread", [SPREAD_CAP_QUANTILE]
    )
    spread = F.col("spread")
    cap = F.col("quantiles")[0]
    return join_lookup(bars, stage(caps, "spread-caps"), [SYMBOL], TIME, "left").select(
        *BAR_KEY,
        day_label(TIME).alias("day_label"),
        "mid_price",
        "spread",
        cap.alias("spread_p99"),
        F.when(spread > cap, cap).otherwise(spread).alias("spread_capped"),
        "imbalance",
        pressure_side(F.col("imbalance")).alias("pressure"),
        "z_score",
        z_score_band(F.col("z_score")).alias("band"),
    )


def compute_hourly_extremes(bars: DataFrame) -> DataFrame:
    """Downsample bars to one chart point per instrument and UTC hour, preserving the extremes."""
    price_time = F.when(F.col("mid_price").isNotNull(), F.col(TIME))
    return (
        normalize_bars(bars)
        .groupBy(SYMBOL, period_start(TIME, HOUR_MICROS).alias("hour_start"))
        .agg(
            F.count("*").alias("n_bars"),
            F.min_by("mid_price", price_time).alias("first_mid"),
            F.max_by("mid_price", price_time).alias("last_mid"),
            F.min("mid_price").alias("min_mid"),
            F.max("mid_price").alias("max_mid"),
            F.max("spread").alias("max_spread"),
            F.count_if(F.col("imbalance") > 0).alias("n_buy"),
            F.count_if(F.col("imbalance") < 0).alias("n_sell"),
            F.min("z_score").alias("min_z_score"),
            F.max("z_score").alias("max_z_score"),
        )
    )


def compute_daily_spread_caps(bars: DataFrame) -> DataFrame:
    """Compute the exact spread cap, exceedance count and max spread per instrument and UTC day."""
    spread, rank = F.col("spread"), F.col("rank")
    rank_window = Window.partitionBy(SYMBOL, DAY).orderBy("spread")
    day_window = full_partition_frame(rank_window)
    rank_exprs = {
        "rank": F.row_number().over(rank_window) - 1,
        "n_bars": F.count("*").over(day_window),
    }
    cap = interpolated_quantile(
        spread, rank, rank, F.col("n_bars"), SPREAD_CAP_QUANTILE, over=day_window
    )
    return (
        with_day(normalize_bars(bars).filter(spread.isNotNull()))
        .withColumns(rank_exprs)
        .withColumn("spread_p99", cap)
        .groupBy(SYMBOL, DAY, "n_bars", "spread_p99")
        .agg(
            F.count_if(spread > F.col("spread_p99")).alias("n_above"),
            F.max(spread).alias("max_spread"),
        )
    )


def estimate_spread_caps(snapshots: DataFrame) -> DataFrame:
    """Estimate each instrument's spread cap in a single pass over any number of snapshots."""
    return compute_approx_quantiles(
        snapshots, [SYMBOL], "spread", [SPREAD_CAP_QUANTILE]
    ).select(
        SYMBOL,
        F.col("n_values").alias("n_snapshots"),
        F.col("quantiles")[0].alias("spread_p99"),
    )


def find_pressure_runs(bars: DataFrame) -> DataFrame:
    """Find consecutive runs of buy or sell pressure, with their mean imbalance and price move."""
    timestamped_price = F.struct(TIME, "mid_price")
    measures = {
        "total": (F.col("imbalance"), F.sum),
        "first": (timestamped_price, F.min),
        "last": (timestamped_price, F.max),
    }
    classified_bars = normalize_bars(bars).withColumn(
        "pressure", pressure_side(F.col("imbalance"))
    )
    run_return = price_return(F.col("first.mid_price"), F.col("last.mid_price"))
    return (
        find_state_runs(classified_bars, "pressure", measures)
        .filter(F.col("pressure") != "none")
        .select(
            SYMBOL,
            "start_time",
            "end_time",
            "pressure",
            "n_bars",
            (F.col("total") / F.col("n_bars")).alias("mean_imbalance"),
            (run_return * BPS_PER_UNIT).alias("move_bps"),
        )
    )


def find_anomaly_runs(bars: DataFrame) -> DataFrame:
    """Find runs where the z-score is outside the normal band, each with its earliest peak."""
    z = F.col("z_score")
    peak_sort_key = F.struct((-F.abs(z)).alias("closeness"), TIME, "z_score")
    classified_bars = normalize_bars(bars).withColumn("band", z_score_band(z))
    return (
        find_state_runs(classified_bars, "band", {"peak": (peak_sort_key, F.min)})
        .filter(F.col("band") != "normal")
        .select(
            SYMBOL,
            "start_time",
            "end_time",
            "band",
            "n_bars",
            F.col("peak.z_score").alias("peak_z_score"),
            F.col(f"peak.{TIME}").alias("peak_time"),
            "is_open",
        )
    )


def compute_regime_returns(bars: DataFrame, config: ModelConfig) -> DataFrame:
    """Compute label counts and the mean forward return by book pressure and z-score band."""
    label_counts = [
        F.count_if(F.col("target") == label).alias(f"n_{name.lower()}")
        for label, name in CLASS_NAMES.items()
    ]
    return (
        with_target(bars, config, keep=["imbalance", "z_score"])
        .filter(F.col("future_return").isNotNull())
        .groupBy(
            pressure_side(F.col("imbalance")).alias("pressure"),
            z_score_band(F.col("z_score")).alias("band"),
        )
        .agg(
            *label_counts,
            (F.avg("future_return") * BPS_PER_UNIT).alias("mean_return_bps"),
        )
    )
