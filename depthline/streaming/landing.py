"""Streaming ingestion of CSV captures from a landing folder."""

import logging
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from depthline.sources import storage
from depthline.sources.captures import REJECTED_FILE_SCHEMA, Captures, find_empty_files
from depthline.sources.workspace import scratch_scope
from depthline.streaming.job import ANY_FILE_AGE, BATCH, LiveJob

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class CaptureIngest(LiveJob):
    """Appends the typed rows of each new file to a Parquet table, exactly once.

    Files must be moved into the landing folder atomically. Files that cannot be loaded are recorded
    in `refused` without failing the job. The output schema is fixed: it includes the columns in
    `extra_types`, and any other extra columns are stored as strings in the `other_fields` map.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_folder: str,
        folder: str,
        extra_types: Mapping[str, str] | None = None,
    ) -> None:
        storage.make_folder(spark, landing_folder)
        # Stream only the file paths, so a large file can still be split across tasks.
        files_df = _create_listing_session(spark).readStream.load(
            str(landing_folder),
            "binaryFile",
            FILE_SCHEMA,
            recursiveFileLookup=True,
            maxFilesPerTrigger=FILES_PER_BATCH,
            **ANY_FILE_AGE,
        )
        super().__init__(files_df.select("path"), folder)
        self.spark = spark
        self.landing = str(landing_folder)
        self.extra_types = dict(extra_types or {})

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"output": self.source.writeStream.foreachBatch(self._ingest)}

    def result(self) -> DataFrame:
        if storage.exists(self.spark, f"{self.folder}/output"):
            return self.spark.read.parquet(f"{self.folder}/output").drop(BATCH)
        return Captures.scan(self.spark, []).snapshots_with_fixed_schema(
            self.extra_types
        )

    def refused(self) -> DataFrame:
        """Return the rejected files with their rejection reasons.

        The stream skips zero-byte files, so those are found by listing the landing folder.
        """
        rejected_df = self.read_table(
            "refused", StructType.fromDDL(REJECTED_FILE_SCHEMA)
        )
        return rejected_df.unionByName(find_empty_files(self.spark, self.landing))

    def _ingest(self, files_df: DataFrame, batch_id: int) -> None:
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)
            for file in files_df.collect()
        ]
        with scratch_scope(self.spark):
            captures = Captures.scan(
                self.source.sparkSession, paths, folder=self.landing
            )
            snapshots_df = captures.snapshots_with_fixed_schema(self.extra_types)
            self.write_batch("output", snapshots_df, batch_id)
            if captures.n_refused:
                log.warning(
                    "Batch %d: refused %d file(s)", batch_id, captures.n_refused
                )
                self.write_batch("refused", captures.refused(), batch_id)


def _create_listing_session(spark: SparkSession) -> SparkSession:
    """Clone the session, limiting file listing to one task per core instead of one per file."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", n_cores
    )
    return session
