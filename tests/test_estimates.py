"""Test that approximate quantiles stay within a relative rank error of 0.001."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from depthline.jobs.analysis import IncrementalSpreadCaps
from depthline.plans import analysis
from depthline.plans.common_sql import LABELLED_BARS, UTC_DAY
from depthline.plans.features_sql import SNAPSHOT_MICROSTRUCTURE
from tests.support import at, data_dir, run_duckdb_sql


@pytest.fixture(params=["shared", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.1") if request.param == "shared" else awkward_dir


def assert_within_rank_tolerance(estimate, values, quantile):
    sorted_values = np.sort(values)
    last_index = len(values) - 1
    min_rank = math.floor((quantile - 0.001) * last_index)
    max_rank = math.ceil((quantile + 0.001) * last_index)
    assert sorted_values[min_rank] <= estimate <= sorted_values[max_rank]


def assert_cumulative_caps(caps, bars_pdf):
    assert sorted(cap[:2] for cap in caps) == sorted(
        set(zip(bars_pdf.symbol, bars_pdf.utc_day))
    )
    for cap in caps:
        spreads_to_date = bars_pdf.spread[
            (bars_pdf.symbol == cap.symbol) & (bars_pdf.utc_day <= cap.utc_day)
        ]
        assert cap.n_bars == len(spreads_to_date)
        assert_within_rank_tolerance(cap.spread_p99, spreads_to_date, 0.99)


def test_snapshot_spread_p99_is_within_rank_tolerance(spark, folder):
    spreads = (
        run_duckdb_sql(SNAPSHOT_MICROSTRUCTURE, folder)
        .to_pandas()
        .groupby("symbol")
        .spread
    )
    caps = analysis.approx_spread_p99(spark, folder).collect()
    assert {cap.symbol: cap.n_snapshots for cap in caps} == spreads.size().to_dict()
    for cap in caps:
        assert_within_rank_tolerance(
            cap.spread_p99, spreads.get_group(cap.symbol), 0.99
        )


def test_snapshot_quintile_edges_are_within_rank_tolerance(spark, folder):
    snapshots_pdf = run_duckdb_sql(SNAPSHOT_MICROSTRUCTURE, folder).to_pandas()
    imbalances = snapshots_pdf.dropna(subset="imbalance").groupby("symbol").imbalance
    edges = analysis.approx_imbalance_quintile_edges(spark, folder).collect()
    expected = [
        (symbol, k, n) for symbol, n in imbalances.size().items() for k in (1, 2, 3, 4)
    ]
    assert sorted(edge[:3] for edge in edges) == expected
    for edge in edges:
        assert_within_rank_tolerance(
            edge.edge, imbalances.get_group(edge.symbol), edge.edge_no / 5
        )


def test_bucket_returns_are_exact_for_approximate_edges(spark, folder):
    bars_pdf = run_duckdb_sql(
        f"FROM {LABELLED_BARS} WHERE imbalance IS NOT NULL", folder
    ).to_pandas()
    buckets = sorted(analysis.approx_return_by_quintile(spark, folder).collect())
    edges = [bucket.upper_edge for bucket in buckets]
    assert len(edges) == 5 and edges[4] == bars_pdf.imbalance.max()
    for k, edge in enumerate(edges[:4], 1):
        assert_within_rank_tolerance(edge, bars_pdf.imbalance, k / 5)
    for bucket in buckets:
        bucket_returns = bars_pdf.r[
            np.searchsorted(edges, bars_pdf.imbalance) == bucket.bucket
        ]
        assert bucket[2:] == pytest.approx(
            (len(bucket_returns), bucket_returns.mean() * 1e4)
        )


def test_running_spread_p99_is_within_rank_tolerance(spark, folder):
    spreads_sql = (
        f"SELECT *, {UTC_DAY} AS utc_day FROM {LABELLED_BARS} WHERE spread IS NOT NULL"
    )
    caps = analysis.approx_running_spread_p99(spark, folder).collect()
    assert_cumulative_caps(caps, run_duckdb_sql(spreads_sql, folder).to_pandas())


def test_running_spread_p99_updates_without_historical_bars(spark, tmp_path):
    day = F.floor(F.col("id") / 86_400)
    is_rare = (F.col("id") % 1000 == 0) & day.isin(0, 3)
    bars_df = spark.range(4 * 86_400).select(
        F.when(is_rare, "rare").otherwise("busy").alias("symbol"),
        F.timestamp_seconds(F.col("id") + int(at().timestamp())).alias("system_time"),
        (F.pmod(F.hash("id"), 10**6) * (1.0 + day)).alias("spread"),
        *(F.lit(1.0).alias(name) for name in ("mid_price", "imbalance", "z_score")),
    )
    for start_day, end_day in [(0, 1), (1, 3), (2, 3), (3, 4)]:
        in_batch = F.col("system_time").between(
            at(days=start_day), at(seconds=-1, days=end_day)
        )
        IncrementalSpreadCaps(spark, tmp_path).extend(bars_df.where(in_batch))

    bars_pdf = bars_df.toArrow().to_pandas()
    bars_pdf["utc_day"] = bars_pdf.system_time.dt.date
    assert_cumulative_caps(
        IncrementalSpreadCaps(spark, tmp_path).read().collect(), bars_pdf
    )
