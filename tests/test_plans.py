"""Test the physical plan properties required for scalability."""

import re

import pytest

from depthline.config import MINUTE_FEATURES, ModelConfig
from depthline.operators.dataset import get_complete_inputs
from depthline.operators.features import feature_bars
from depthline.plans import analysis, datasets, features, ingest, monitoring
from tests.support import data_dir, max_partition_fraction


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.load_csv_snapshots,
        ingest.dedupe_snapshots,
        ingest.late_arrival_profile,
        ingest.feed_gap_report,
        features.resample_custom_interval,
        features.snapshot_rolling_zscore,
        datasets.chronological_split,
        datasets.label_config_sweep,
        analysis.imbalance_return_study,
        analysis.pressure_episodes,
        monitoring.compare_models,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_cross_joins_or_unchunked_windows(spark, query):
    plan = get_final_plan(query(spark, data_dir("sf0.001")))
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)
    assert not re.search(
        r"windowspecdefinition\((symbol#\d+, )?(system_time|seq)#\w+ [AD]", plan
    )


def test_offsets_prune_columns_and_reuse_exchange(spark):
    plan = get_final_plan(datasets.forward_returns(spark, data_dir("sf0.001")))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.sub(r"#\d+", "", scanned_columns) == "symbol,system_time,mid_price"
    assert "ReusedExchange" in plan


def test_partial_deduplication_runs_before_shuffle(spark):
    plan = get_final_plan(features.snapshot_microstructure(spark, data_dir("sf0.001")))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial", plan)
    assert "feed_note" not in plan and "IsNotNull(system_time)" in plan


def test_single_instrument_is_distributed_across_partitions(spark):
    df = spark.range(150_000).selectExpr(
        "id as seq",
        "'A' || (id div 1000000) as symbol",
        "timestamp_seconds(id * 60) as system_time",
        "-1e-4 as bids_distance_0",
        *(
            f"1e-4 as {name}"
            for name in ("asks_distance_0", "spread", "imbalance", "z_score")
        ),
        *(f"1e2 as {name}" for name in ("midpoint", "mid_price")),
        *(f"1e1 as {side}_notional_0" for side in ("bids", "asks")),
    )
    assert max_partition_fraction(feature_bars(df, MINUTE_FEATURES)) < 0.3
    assert max_partition_fraction(get_complete_inputs(df, ModelConfig())) < 0.3
