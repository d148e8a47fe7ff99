"""Test loading capture files with varying layouts and writing them to tables."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest

from depthline.config import MINUTE_FEATURES
from depthline.operators.cleaning import clean_snapshots
from depthline.schema import BAR_COLUMNS, REQUIRED_COLUMNS
from depthline.session import with_settings
from depthline.sources.archive import restore_captures
from depthline.sources.captures import Captures, validate_file_contents
from depthline.sources.snapshots import load_bars, load_snapshots
from depthline.sources.tables import read_table, write_table
from depthline.sources.workspace import (
    _get_shared_folder,
    application_folder,
    scratch_scope,
    stage,
)
from tests.support import at, collect_column, collect_records

HEADER = "," + ",".join(REQUIRED_COLUMNS)
BOOK = "0.5,-0.25,0.25,30,10"


def write_snapshot_csv(path: Path, *lines: str, header: str = HEADER) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([header, *(f"{i},{line}" for i, line in enumerate(lines))])
    )
    return path


def make_pandas_snapshots(timestamps, midpoints) -> pd.DataFrame:
    rows = [
        (ts, mid, 0.5, -0.25, 0.25, 30, 10) for ts, mid in zip(timestamps, midpoints)
    ]
    return pd.DataFrame(rows, columns=REQUIRED_COLUMNS)


def test_later_file_takes_precedence_and_invalid_files_are_reported(
    spark, tmp_path, caplog
):
    write_snapshot_csv(tmp_path / "XYZ_9.csv", f"2024-01-01 00:00:05,100,{BOOK}")
    write_snapshot_csv(
        tmp_path / "deeper" / "XYZ_10.csv", f"2024-01-01 00:00:05,104,{BOOK}"
    )
    write_snapshot_csv(tmp_path / "XYZ_11.csv")
    write_snapshot_csv(tmp_path / "XYZ_12.CSV", f"2024-01-01 00:00:05,1,{BOOK}")
    write_snapshot_csv(
        tmp_path / "XYZ_13.csv", "1", header=HEADER.replace("spread", "gap")
    )
    (tmp_path / "XYZ_14.csv").touch()
    loaded = load_snapshots(spark, tmp_path)
    assert collect_column(clean_snapshots(loaded.snapshots), "midpoint") == [104]
    statuses = collect_column(loaded.refused, "status", "file_id")
    assert statuses == ["empty", "unsupported_format", "missing_columns", "empty"]
    assert "missing_columns (spread)" in caplog.text


def test_symbol_column_is_used_only_when_specified(spark, tmp_path):
    lines = [f"2024-01-01 00:00:05,100,{BOOK}{suffix}" for suffix in (",ONE", ",", "")]
    csv_path = write_snapshot_csv(
        tmp_path / "TWO.csv", *lines, header=f"{HEADER},symbol"
    )
    default_df = load_snapshots(spark, csv_path).snapshots.orderBy("seq")
    assert default_df.select("symbol", "csv_symbol").collect() == [
        ("TWO", "ONE"),
        *[("TWO", None)] * 2,
    ]
    explicit_df = load_snapshots(spark, csv_path, symbol_column="symbol").snapshots
    assert collect_column(explicit_df, "symbol") == ["ONE", "TWO", "TWO"]


def test_extra_column_values_are_preserved(spark, tmp_path):
    extra_columns = {
        "mixed": ("1", "2", "A17"),
        "padded": ("007", "1", "2"),
        "long_id": ("1234567890123456789", "1", "2"),
        "bids_venue_0": ("x", "y", "z"),
        "path": ("a", "b", "c"),
        "Spread": ("wide", "1", "1"),
        "seq": ("5", "0.30000000000000004", "-1e-3"),
    }
    extra_fields = map(",".join, zip(*extra_columns.values()))
    lines = [
        f"2024-01-01 00:00:05,100,{BOOK},{fields},again" for fields in extra_fields
    ]
    csv_path = write_snapshot_csv(
        tmp_path / "A.csv", *lines, header=f"{HEADER},{','.join(extra_columns)},mixed"
    )
    loaded = (
        load_snapshots(spark, csv_path).snapshots.orderBy("seq").toArrow().to_pydict()
    )
    assert loaded["csv_seq"] == [float(field) for field in extra_columns.pop("seq")]
    assert loaded["mixed.15"] == ["again"] * 3
    for name, fields in extra_columns.items():
        assert tuple(loaded.get(f"csv_{name}") or loaded[name]) == fields


def test_columns_over_limit_are_stored_in_other_fields(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("depthline.sources.captures.MAX_COLUMNS", 2)
    line = f"2024-01-01 00:00:05,100,{BOOK}"
    write_snapshot_csv(tmp_path / "A_1.csv", f"{line},x", header=f"{HEADER},venue")
    write_snapshot_csv(
        tmp_path / "A_2.csv", f"{line},p,q,r,y", header=f"{HEADER},a,b,c,venue"
    )
    rows = (
        load_snapshots(spark, tmp_path)
        .snapshots.select("venue", "a", "other_fields")
        .collect()
    )
    assert sorted(rows) == [("x", None, {}), ("y", "p", {"b": "q", "c": "r"})]


def test_loading_matches_validation_for_restored_captures(spark, tmp_path):
    line = f"0,2024-01-01 00:00:05,100,{BOOK}"
    long_symbol = "板" * 200
    files = [
        (1, "a.csv", long_symbol, "\n".join([HEADER, line, HEADER, HEADER, line])),
        (2, "b.csv", "B_7", f"{HEADER}\r\n{HEADER}"),
        (3, "c.csv", "C", ""),
    ]
    archive = spark.createDataFrame(files, ["file_id", "path", "symbol", "content"])
    assert collect_column(validate_file_contents(archive), "n_rows", "file_id") == [
        4,
        1,
        0,
    ]
    loaded = load_snapshots(spark, restore_captures(archive, tmp_path))
    assert dict(loaded.snapshots.groupBy("symbol").count().collect()) == {
        long_symbol: 4,
        "B_7": 1,
    }
    assert loaded.refused.select("file_id", "symbol", "status").collect() == [
        (3, "C", "empty")
    ]


def test_large_capture_is_split_across_partitions(spark, tmp_path):
    lines = [f"2024-01-01 00:00:00,{index},{BOOK}" for index in range(2000)]
    csv_path = write_snapshot_csv(tmp_path / "XYZ.csv", *lines)
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = Captures.scan(spark, [csv_path]).snapshots()
        assert df.selectExpr("spark_partition_id()").distinct().count() > 10
        assert collect_column(df, "midpoint", "row_index") == list(range(2000))


@pytest.mark.parametrize("zone", [None, "Asia/Tokyo"])
def test_loads_parquet_written_by_pandas(spark, tmp_path, zone):
    timestamps = pd.DatetimeIndex([at(1), at(1), at(0)]).tz_convert(zone)
    pdf = make_pandas_snapshots(timestamps, [100, 104, 96]).rename(
        columns={"system_time": "stamp"}
    )
    pdf.to_parquet(tmp_path / "XYZ.parquet")
    loaded = load_snapshots(spark, tmp_path / "XYZ.parquet", timestamp_column="stamp")
    rows = collect_records(clean_snapshots(loaded.snapshots), "system_time")
    assert [(row["symbol"], row["system_time"], row["midpoint"]) for row in rows] == [
        ("XYZ", at(0), 96),
        ("XYZ", at(1), 104),
    ]


def test_loads_feature_files_with_pandas_datetime_index(spark, tmp_path):
    index = pd.DatetimeIndex([at(0), at(1)], name="system_time")
    for symbol in ("ONE", "TWO"):
        pd.DataFrame(1.0, index, BAR_COLUMNS).to_parquet(tmp_path / f"{symbol}.parquet")
    bars = load_bars(spark, f"{tmp_path}/*.parquet")
    assert collect_column(bars, "symbol") == ["ONE", "ONE", "TWO", "TWO"]
    assert collect_column(bars, "system_time") == [at(0), at(1)] * 2


def test_unsupported_or_missing_inputs_raise(spark, tmp_path):
    with pytest.raises(ValueError, match="suffix"):
        load_snapshots(spark, tmp_path / "XYZ.json")
    for loader in (load_snapshots, load_bars):
        with pytest.raises(FileNotFoundError):
            loader(spark, tmp_path / "XYZ.parquet")


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_restore_captures_writes_only_to_output_dir(spark, awkward_dir, tmp_path):
    archive = read_table(spark, awkward_dir, "snapshot_files")
    output_dir = tmp_path / "a b" / "c%20"
    restore_captures(archive, output_dir)
    files = [
        p for p in tmp_path.rglob("*") if p.is_file() and "_manifest" not in p.parts
    ]
    assert {path.parent for path in files} == {output_dir}
    contents = sorted(row.content.encode() for row in archive.collect())
    assert sorted(path.read_bytes() for path in files) == contents


def test_user_checkpoint_dir_takes_precedence_over_temp_dir():
    context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: "hdfs:/shared/run"
    )
    assert (
        _get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
        == "hdfs:/shared/run"
    )


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    assert spark.conf.get("spark.checkpoint.dir") in application_folder(spark)
    with scratch_scope(spark):
        file = Path(
            stage(spark.range(1), "one").rows.inputFiles()[0].removeprefix("file://")
        )
        assert file.is_relative_to(application_folder(spark).removeprefix("file:"))
        assert file.exists()
    assert not file.exists()
