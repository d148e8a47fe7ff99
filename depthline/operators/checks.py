"""Validation checks that fail fast with a descriptive error message."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from depthline.schema import REQUIRED_COLUMNS


class EmptyStageError(ValueError):
    """Raised when a pipeline stage produces no rows."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"No rows are left after stage '{stage}'")
        self.stage = stage


def require_columns(
    df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return `df`, or raise `ValueError` listing any missing required columns (case-sensitive)."""
    missing = sorted(name for name in required if name not in df.columns)
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")
    return df


def require_rows(df: DataFrame, stage: str) -> DataFrame:
    """Return `df`, or raise `EmptyStageError` if it is empty. This triggers a Spark job."""
    if df.isEmpty():
        raise EmptyStageError(stage)
    return df
