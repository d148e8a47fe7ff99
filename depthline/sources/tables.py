"""Read and write Parquet tables, including partition overwrites and upserts."""

import json
import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depthline.sources import storage

log = logging.getLogger(__name__)

# Partition column values as they appear in the partition path.
Partition = tuple[str, ...]

# Entries in a table directory written by Spark: data files, partitions, checksums, staging and metadata.
TABLE_ENTRY_PATTERN = re.compile(r"part-.*|\w+=.*|\..*\.crc|\.spark-staging-.*|_.*")


@dataclass(frozen=True)
class Written:
    """The result of a table write: a DataFrame over the output, its row count and observed metrics."""

    rows: DataFrame
    n_rows: int
    metrics: dict[str, Any]

    def select(self, *columns: Column | str) -> "Written":
        """Select columns, preserving the row count and metrics."""
        return replace(self, rows=self.rows.select(*columns))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, directory or glob, raising `FileNotFoundError` if it does not exist."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    return spark.read.parquet(str(path))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    compression: str = "snappy",
    metrics: dict[str, Column] | None = None,
) -> Written:
    """Create or overwrite a Parquet table, raising `FileExistsError` if `path` has unrelated files.

    The row count and the aggregates in `metrics` are observed during the write, with no extra scan.
    """
    spark = rows.sparkSession
    observation = Observation()
    if not all(
        map(TABLE_ENTRY_PATTERN.fullmatch, storage.list_child_names(spark, path))
    ):
        raise FileExistsError(f"{path} holds something other than earlier output")
    metric_columns = [value.alias(name) for name, value in (metrics or {}).items()]
    observed_df = rows.observe(
        observation, F.count("*").alias("_n_rows"), *metric_columns
    )
    observed_df.write.parquet(str(path), "overwrite", list(partition_by), compression)
    metric_values = dict(observation.get)
    written_df = spark.read.schema(rows.schema).parquet(str(path))
    return Written(written_df, metric_values.pop("_n_rows"), metric_values)


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table partitioned by date or integer columns. Assumes a single writer."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...]
    compression: str = "snappy"

    def read(
        self, schema: StructType, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the table, or only `partitions` without listing others. A missing table reads as empty."""
        paths = [self.path] if partitions is None else map(self._folder, partitions)
        paths = [path for path in paths if storage.exists(self.spark, path)]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the sorted, distinct partition values in `rows`."""
        partitions_df = rows.select(
            *(F.col(name).cast("string") for name in self.partition_by)
        )
        return sorted(tuple(row) for row in partitions_df.distinct().collect())

    def replace(
        self, rows: DataFrame, partitions: Iterable[Partition] = ()
    ) -> list[Partition]:
        """Overwrite the partitions present in `rows` and truncate any others in `partitions`.

        Returns the partitions that `rows` were written to. Rerun the call if it is interrupted.
        """
        observation = Observation()
        partition_values = F.struct(
            *(F.col(name).cast("string") for name in self.partition_by)
        )
        (
            rows.hint("rebalance", *self.partition_by)
            .observe(observation, F.collect_set(partition_values).alias("partitions"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, "overwrite", list(self.partition_by), self.compression)
        )
        written_partitions = {tuple(row) for row in observation.get["partitions"]}
        for partition in set(partitions) - written_partitions:
            if storage.exists(self.spark, self._folder(partition)):
                write_table(
                    rows.drop(*self.partition_by).limit(0), self._folder(partition)
                )
        return sorted(written_partitions)

    def upsert(self, rows: DataFrame, keys_df: DataFrame) -> None:
        """Delete existing rows that match `keys_df` and insert `rows`, whose keys must be in `keys_df`.

        `keys_df` must include the partition columns. Only its partitions are rewritten.
        """
        partitions = self.partitions_of(keys_df)
        unmatched_df = self.read(rows.schema, partitions).join(
            keys_df, keys_df.columns, "left_anti"
        )
        self.rewrite(unmatched_df.unionByName(rows), partitions)

    def rewrite(self, rows: DataFrame, partitions: list[Partition]) -> None:
        """Overwrite `partitions` with rows derived from those same partitions.

        The rows cannot be recomputed from a partially overwritten partition, so they are fully
        staged first. `recover` completes a rewrite that was interrupted after staging.
        """
        if not partitions:
            return
        staging_dir = storage.ManagedFolder(self.spark, f"{self.path}/_pending", "rows")
        write_table(rows, staging_dir.path)
        pending_commit = {"rows": staging_dir.path, "partitions": partitions}
        storage.write_text(
            self.spark, self._pending_note, json.dumps(pending_commit) + "\n"
        )
        self._publish(pending_commit)
        staging_dir.remove()

    def recover(self) -> None:
        """Complete an interrupted `rewrite` or `upsert`, if there is one."""
        text = storage.read_text(self.spark, self._pending_note)
        if text.endswith("\n"):
            pending_commit = json.loads(text)
            self._publish(pending_commit)
            log.warning(
                "Completed a stopped upsert; %s is no longer needed",
                pending_commit["rows"],
            )

    def _publish(self, commit: dict[str, Any]) -> None:
        self.replace(
            self.spark.read.parquet(commit["rows"]), map(tuple, commit["partitions"])
        )
        storage.write_text(self.spark, self._pending_note, "")

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending/upsert.json"

    def _folder(self, partition: Partition) -> str:
        segments = [
            f"{name}={value}" for name, value in zip(self.partition_by, partition)
        ]
        return "/".join([self.path, *segments])
