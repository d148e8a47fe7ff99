"""Test that streaming matches batch results across micro-batch splits and pre-commit crashes."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from depthline.operators.signals import outcomes
from depthline.schema import REQUIRED_COLUMNS
from depthline.sources.tables import PartitionedTable, read_table
from depthline.streaming.landing import CaptureIngest
from depthline.streaming.revisable import LOG_BUCKETS, LatestBooks, RevisableBars
from tests.support import (
    BAR_SCHEMA,
    SNAPSHOT_SCHEMA,
    SimulatedCrash,
    at,
    collect_column,
    make_snapshot,
)

FEED_SCHEMA = f"seq long, received_at timestamp, {BAR_SCHEMA}"
CROSSED_BOOK = {"distances": (0.01, -0.01)}


class ManualStreamSource:
    """A Parquet-backed streaming source that tests can append rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def send(self, *rows):
        batch_df = self.spark.createDataFrame(list(rows), self.schema).repartition(1)
        batch_df.write.parquet(self.folder, "append")


def make_alerting_bar(minute, received_minute):
    """Build a bar whose z-score alternates between the high and low bands each minute."""
    return (
        minute,
        at(received_minute),
        "A",
        at(minute),
        100.0,
        0.1,
        0.0,
        3.0 * (-1) ** minute,
    )


def stop_before_commit(job, method_name, monkeypatch):
    """Process the job's next micro-batch, then simulate a crash before Spark commits it."""
    original_method = getattr(job, method_name)

    def process_then_crash(*args):
        original_method(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, method_name, process_then_crash)
        job.catch_up()


def test_old_partitions_are_not_reread_and_logs_are_compacted(
    spark, tmp_path, monkeypatch
):
    feed = ManualStreamSource(spark, tmp_path / "feed", SNAPSHOT_SCHEMA)
    job = LatestBooks(feed.stream, tmp_path / "job")
    feed.send(make_snapshot(0, at(0), 7, symbol="idle"), make_snapshot(1, at(0), 50))
    job.catch_up()
    old_files = {path.name for path in Path(job.folder).glob("*/period=*/**/*.parquet")}
    original_read = PartitionedTable.read
    files_read = set()

    def read_spy(*args):
        df = original_read(*args)
        files_read.update(Path(uri).name for uri in df.inputFiles())
        return df

    monkeypatch.setattr(PartitionedTable, "read", read_spy)
    with job.running() as (query,):
        for batch in range(1, LOG_BUCKETS + 2):
            feed.send(make_snapshot(10 + batch, at(days=3), 100 + batch))
            query.processAllAvailable()
    assert old_files and files_read and not old_files & files_read
    assert collect_column(job.result(), "mid_price") == pytest.approx(
        [101 + LOG_BUCKETS, 7]
    )
    log_df = spark.read.parquet(f"{job.folder}/log")
    assert collect_column(log_df, "seq", "seq") == [
        0,
        1,
        10 + LOG_BUCKETS,
        11 + LOG_BUCKETS,
    ]


@pytest.mark.parametrize("kind", [RevisableBars, LatestBooks])
def test_crossed_book_corrections_retract_rows(spark, tmp_path, kind):
    feed = ManualStreamSource(spark, tmp_path / "feed", SNAPSHOT_SCHEMA)
    job = kind(feed.stream, tmp_path / "job")

    def ingest_and_get_times(*rows):
        feed.send(*rows)
        job.catch_up()
        return collect_column(job.result(), "system_time")

    assert job.result().isEmpty()
    assert ingest_and_get_times(
        make_snapshot(1, at(0), 100), make_snapshot(2, at(500), 101)
    )[-1] == at(500)
    assert ingest_and_get_times(make_snapshot(9, at(500), 101, **CROSSED_BOOK)) == [
        at(0)
    ]
    assert ingest_and_get_times(make_snapshot(3, at(500), 102)) == [at(0)]
    assert ingest_and_get_times(make_snapshot(10, at(0), 100, **CROSSED_BOOK)) == []


def test_landing_files_are_ingested_exactly_once_regardless_of_age(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    job = CaptureIngest(spark, landing_dir, tmp_path / "job")
    csv_text = f",{','.join(REQUIRED_COLUMNS)},venue\n0,2024-01-01 00:00:00,100,1,-0.1,0.1,1,1,x\n"
    assert job.result().isEmpty()

    (landing_dir / "A_1.csv").touch()
    job.catch_up()
    (landing_dir / "[A]_2.csv").write_text(csv_text)
    (landing_dir / "A_3.json").write_text(csv_text)
    stop_before_commit(job, "_ingest", monkeypatch)
    (landing_dir / "A_4.csv").write_text(csv_text.replace("midpoint", "mid"))
    (landing_dir / "A_5.csv").write_text(csv_text.replace(",venue", ""))
    eight_days_ago = time.time() - 8 * 86_400
    os.utime(landing_dir / "A_5.csv", (eight_days_ago, eight_days_ago))
    job.catch_up()

    rows = job.result().select("file_id", "symbol", "other_fields").collect()
    assert sorted(rows) == [(2, "[A]", {"venue": "x"}), (5, "A", {})]
    statuses = collect_column(job.refused(), "status", "file_id")
    assert statuses == ["empty", "unsupported_format", "missing_columns"]
