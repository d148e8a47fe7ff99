"""End-to-end CLI tests, from raw snapshots to forecasts."""

import shutil

import pytest

from depthline.cli import main
from depthline.schema import REQUIRED_COLUMNS
from depthline.session import with_settings
from tests.support import at, data_dir

FAST_TRAINING_ARGS = "--n-estimators 4 --lags 2 1 --horizon 3"


@pytest.fixture
def run(spark, tmp_path):
    """Yield a CLI runner that expands {data} and {out} to the input and output directories."""
    dirs = {"data": data_dir("sf0.001"), "out": tmp_path}
    with with_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield lambda command: main([arg.format(**dirs) for arg in command.split()])


def test_extend_backfill_and_merge_daily_table(spark, run, tmp_path):
    history_path = "{data}/book_snapshots.parquet"
    assert run(f"extend {history_path} {{out}}/daily --through 2024-02-28") == 0
    assert run(f"backfill {history_path} {{out}}/daily 2024-02-29") == 0
    count_before_merge = spark.read.parquet(str(tmp_path / "daily")).count()
    assert (
        run(f"merge {history_path} {{data}}/late_snapshots.parquet {{out}}/daily") == 0
    )
    assert spark.read.parquet(str(tmp_path / "daily")).count() > count_before_merge


def test_pipeline_runs_from_csv_ingestion_to_model_evaluation(spark, run, tmp_path):
    def write_landing_csv(subdir, file_id, minutes):
        header = f",{','.join(REQUIRED_COLUMNS)},venue"
        book_fields = "1,-0.001,0.001,3,1,x"
        lines = [
            f"{n},{at(n).isoformat()},{100 + n * file_id % 7},{book_fields}"
            for n in minutes
        ]
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / f"A_{file_id}.csv").write_text("\n".join([header, *lines]))

    write_landing_csv("landing", 1, range(200))
    write_landing_csv("late", 2, range(190, 210))
    for command in (
        "watch {out}/landing {out}/raw",
        "watch {out}/late {out}/raw-late",
        "extend {out}/raw/output {out}/daily --format parquet",
        "merge {out}/raw/output {out}/raw-late/output {out}/daily --format parquet",
        "train {out}/daily {out}/model " + FAST_TRAINING_ARGS,
        "evaluate {out}/daily {out}/model --output {out}/confusion",
    ):
        assert run(command) == 0, command
    confusion_cells = spark.read.parquet(str(tmp_path / "confusion")).collect()
    assert sum(cell.n_bars for cell in confusion_cells) == 210 - 5 - 3


def test_features_and_model_have_default_paths(run, caplog):
    assert run("train") == 1
    assert "No table at data/features" in caplog.text


def test_invalid_input_logs_error_and_returns_exit_code_1(run, caplog):
    assert run("forecast {out}/book.json {out}/features {out}/model") == 1
    assert "suffix" in caplog.text
