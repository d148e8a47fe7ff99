"""Staging of intermediate results on shared storage, so they survive executor loss.

Each Spark application gets its own folder under `spark.checkpoint.dir`. This module creates the
folder, and it is deleted when the application exits.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from depthline.sources.storage import ManagedFolder
from depthline.sources.tables import Written, write_table

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def application_folder(spark: SparkSession) -> str:
    """Return this application's folder on shared storage, creating it on first use."""
    key = spark.sparkContext.applicationId, _get_shared_folder(spark)
    if key not in _application_folders:
        folder = ManagedFolder(spark, key[1], "depthline")
        folder.remove_on_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_scope_folder.get() or application_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so it does not accumulate in long jobs."""
    folder = ManagedFolder(spark, application_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def stage(
    df: DataFrame,
    name: str,
    partition_by: tuple[str, ...] = (),
    metrics: dict[str, Column] | None = None,
) -> Written:
    """Materialize `df` as a scratch table, so repeated reads do not recompute it."""
    return write_table(
        df, scratch_path(df.sparkSession, name), partition_by, metrics=metrics
    )


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a shared checkpoint directory, if none is set, so iterative jobs can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{application_folder(spark)}/checkpoints")


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp folder."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if shared_dir and not shared_dir.startswith(tuple(_application_folders.values())):
        return shared_dir
    if not re.match(r"local($|\[|-cluster)", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
