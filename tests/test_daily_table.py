"""Test that incremental updates to the daily feature table match a full build, even after crashes."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from depthline.config import FeatureConfig
from depthline.functions.clock import MINUTE_MICROS, utc_midnight
from depthline.jobs.daily import DailyFeatureTable
from depthline.operators.changes import Reach
from depthline.operators.cleaning import clean_snapshots
from depthline.operators.features import feature_bars
from depthline.operators.pruning import prune_snapshots
from depthline.operators.resampling import fill_grid, resample_snapshots
from depthline.sources.tables import PartitionedTable, read_table
from tests.support import SimulatedCrash, assert_same_rows, at, make_snapshot, snapshots

CONFIG = FeatureConfig("1h", rolling_window=5)
DAYS = [date(2024, 1, day) for day in (1, 2, 3, 4)]
CROSSED_BOOK = {"distances": (0.01, -0.01)}

HISTORY = [
    make_snapshot(0, at(600), 100),
    make_snapshot(1, at(1400), 101),
    make_snapshot(2, at(60, days=2), 103),
    make_snapshot(3, at(60, days=3), 99),
    *(
        make_snapshot(10 + i, at(days=i % 2), 50, symbol="BCDEFG"[i // 2])
        for i in range(12)
    ),
]
INCREMENTAL_BATCH = [
    make_snapshot(100, at(500), 98),
    make_snapshot(101, at(60, days=3), 99, **CROSSED_BOOK),
    make_snapshot(102, at(5), 7, symbol="new"),
    HISTORY[1],
]


@pytest.fixture
def table(spark, tmp_path):
    return DailyFeatureTable(spark, tmp_path / "features", CONFIG)


def assert_matches_full_build(table, rows):
    expected_df = feature_bars(snapshots(table.spark, rows), CONFIG)
    assert_same_rows(table.read().select(expected_df.columns), expected_df)
    assert_same_rows(
        table.spark.read.parquet(table.path).select(expected_df.columns), expected_df
    )


def files(table, day="*"):
    return set(Path(table.path).glob(f"utc_day={day}/*/*.parquet"))


def test_backfill_overwrites_only_target_day(spark, table):
    stale_rows = [*HISTORY, make_snapshot(50, at(30, days=1), 9, symbol="gone")]
    table.build(snapshots(spark, stale_rows))
    other_day_files = files(table) - files(table, DAYS[1])
    for _ in range(2):
        table.backfill(snapshots(spark, HISTORY), DAYS[1])
        assert_matches_full_build(table, HISTORY)
        assert files(table) - files(table, DAYS[1]) == other_day_files


@pytest.mark.parametrize("first_hour, last_hour", [(-5, 0), (1, 2), (3, 20), (31, 32)])
def test_pruning_snapshots_preserves_bars(spark, awkward_dir, first_hour, last_hour):
    snapshots_df = read_table(spark, awkward_dir, "book_snapshots")
    leap_day = utc_midnight(date(2024, 2, 29))
    start, end = (leap_day + timedelta(hours=hour) for hour in (first_hour, last_hour))
    pruned_df = prune_snapshots(snapshots_df, start, end)

    def build_bars(df):
        filled_df = fill_grid(
            resample_snapshots(clean_snapshots(df), MINUTE_MICROS), MINUTE_MICROS
        )
        return filled_df.filter(
            (filled_df.system_time >= start) & (filled_df.system_time < end)
        )

    assert_same_rows(build_bars(pruned_df), build_bars(snapshots_df))
    assert pruned_df.count() < 0.9 * snapshots_df.count()


def test_extend_skips_complete_days_and_recovers_from_partial_write(
    spark, table, monkeypatch
):
    history_df = snapshots(spark, HISTORY)
    assert table.extend(history_df, through=DAYS[0]) == DAYS[:1]
    first_day_files = files(table)
    original_replace = PartitionedTable.replace

    def crash_after_partial_write(self, df, partitions):
        original_replace(self, df.limit(3), partitions)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "replace", crash_after_partial_write)
        table.extend(history_df)
    assert table.complete_days() == DAYS[:1]

    assert table.extend(history_df) == DAYS[1:]
    assert table.extend(history_df) == []
    assert files(table, DAYS[0]) == first_day_files
    assert_matches_full_build(table, HISTORY)


def test_extend_requires_only_new_snapshots(spark, table):
    rows = [*HISTORY, make_snapshot(60, at(200, days=3), 55, symbol="B")]
    for day in DAYS:
        day_df = snapshots(spark, [row for row in rows if row[2].date() == day])
        assert table.extend(day_df) == [day]
        if day == DAYS[1]:
            correction = make_snapshot(70, at(1400), 90)
            history_df = snapshots(spark, [row for row in rows if row[2].date() <= day])
            table.merge(history_df, snapshots(spark, [correction]))
    assert_matches_full_build(table, [*rows, correction])


def test_merge_rewrites_only_changed_partitions(spark, table):
    history_df = snapshots(spark, HISTORY)
    batch_df = snapshots(spark, INCREMENTAL_BATCH)
    table.build(history_df)
    unchanged_day_files = files(table, DAYS[1])
    assert table.merge(history_df, batch_df) == {"insert": 3, "update": 4, "delete": 24}
    assert_matches_full_build(table, HISTORY + INCREMENTAL_BATCH)
    assert files(table, DAYS[1]) == unchanged_day_files

    merged_files = files(table)
    assert table.merge(history_df, batch_df) == {"insert": 0, "update": 0, "delete": 0}
    assert files(table) == merged_files


def test_small_correction_reads_and_recomputes_only_affected_days(
    spark, table, monkeypatch
):
    history = [
        make_snapshot(hour, at(60 * hour), 100 + hour % 7) for hour in range(24 * 10)
    ]
    corrections = [
        make_snapshot(1000, at(60 * 22, days=2), 90),
        make_snapshot(1001, at(725, days=7), 91),
    ]
    table.build(snapshots(spark, history))
    original_read = PartitionedTable.read
    days_read = set()

    def spy_read(self, schema, partitions):
        days_read.update(day for day, _ in partitions)
        return original_read(self, schema, partitions)

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "read", spy_read)
        counts = table.merge(snapshots(spark, history), snapshots(spark, corrections))
    assert counts == {"insert": 0, "update": 10, "delete": 0}
    assert days_read == {"2024-01-03", "2024-01-04", "2024-01-08"}
    assert_matches_full_build(table, history + corrections)
    recompute_scope = Reach.of(
        snapshots(spark, history), snapshots(spark, corrections), table._grid, "float"
    )
    assert recompute_scope.snapshots.count() < 4 * 24


def test_merge_recovers_from_crash_between_delete_and_write(spark, table, monkeypatch):
    history_df = snapshots(spark, HISTORY)
    batch_df = snapshots(spark, INCREMENTAL_BATCH)
    table.build(history_df)
    original_replace = PartitionedTable.replace

    def crash_after_delete(self, df, partitions):
        original_replace(self, df.limit(0), partitions)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "replace", crash_after_delete)
        table.merge(history_df, batch_df)
    table.merge(history_df, batch_df)
    assert_matches_full_build(table, HISTORY + INCREMENTAL_BATCH)


def test_existing_table_rejects_mismatched_config(spark, table):
    table.backfill(snapshots(spark, HISTORY), DAYS[0])
    mismatched_table = DailyFeatureTable(
        spark, table.path, FeatureConfig("1h", rolling_window=6)
    )
    with pytest.raises(ValueError, match="is built with"):
        mismatched_table.backfill(snapshots(spark, HISTORY), DAYS[1])
