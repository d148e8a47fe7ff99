"""Queries that ingest raw captures and report on data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.jobs.etl import consolidate_captures, quarantine_snapshots
from depthline.operators import quality
from depthline.operators.cleaning import rank_latest_versions
from depthline.schema import BAR_KEY, REQUIRED_COLUMNS, SEQ, SYMBOL, TIME
from depthline.sources.archive import restore_captures
from depthline.sources.captures import Captures, validate_file_contents
from depthline.sources.tables import read_table, table_path
from depthline.sources.workspace import scratch_path

# The optional columns that the recorder writes, with their types.
RECORDER_EXTRA_COLUMNS = {
    "bids_notional_1": "double",
    "asks_notional_1": "double",
    "feed_note": "string",
}


def restore_capture_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the original capture files from the archive to a new directory and return its path."""
    archive_df = read_table(spark, data_dir, "snapshot_files")
    return restore_captures(archive_df, scratch_path(spark, "captures"))


def load_csv_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid CSV captures into typed rows, mapping columns by each file's header."""
    snapshots_df = Captures.scan(
        spark, [restore_capture_folder(spark, data_dir)]
    ).snapshots(RECORDER_EXTRA_COLUMNS)
    return snapshots_df.select(
        "file_id", "row_index", SYMBOL, *REQUIRED_COLUMNS, *RECORDER_EXTRA_COLUMNS
    )


def validate_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived file's validation status, including the reason for any failure."""
    validation_df = validate_file_contents(
        read_table(spark, data_dir, "snapshot_files")
    )
    return validation_df.select(
        "file_id", "path", "status", "missing_columns", "n_rows"
    )


def load_mixed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV captures and Parquet ticks into one table and summarize it by format and symbol."""
    input_paths = [
        restore_capture_folder(spark, data_dir),
        table_path(data_dir, "book_ticks"),
    ]
    snapshots_df = consolidate_captures(
        spark, input_paths, scratch_path(spark, "snapshots")
    ).snapshots
    return snapshots_df.groupBy("source_format", SYMBOL).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(TIME).isNull()).alias("n_untimed"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        F.avg("midpoint").alias("mean_midpoint"),
    )


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each snapshot with its chronological rank and version count."""
    return rank_latest_versions(read_table(spark, data_dir, "book_snapshots"))


def etl_stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each instrument's rows after every cleaning stage and flag instruments left empty."""
    return quality.cleaning_row_counts(read_table(spark, data_dir, "book_snapshots"))


def quarantine_rejected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected snapshots separately and return rejected rows with reasons."""
    snapshots_df = read_table(spark, data_dir, "book_snapshots")
    rejected_df = quarantine_snapshots(
        snapshots_df, scratch_path(spark, "quarantine")
    ).rejected
    return rejected_df.select(SEQ, "reason", *BAR_KEY, "n_rows")


def float_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each instrument's spread error from rounding prices to single precision."""
    return quality.single_precision_loss(read_table(spark, data_dir, "book_snapshots"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order snapshots per instrument to help choose a streaming watermark delay."""
    return quality.lateness_profile(read_table(spark, data_dir, "book_snapshots"))


def feed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed gaps: time ranges in which every minute bar is forward-filled."""
    return quality.feed_gaps(read_table(spark, data_dir, "book_snapshots"))


def bar_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each instrument's live bars that are revised, too late for streaming, or missing."""
    return quality.bar_delivery_report(read_table(spark, data_dir, "bar_feed"))
