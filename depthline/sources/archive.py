"""Restore captures from an archive table (`file_id`, `path`, `symbol`, `content`) to a directory."""

from collections.abc import Iterable
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from depthline.sources import storage
from depthline.sources.captures import MANIFEST

SUFFIX_PATTERN = r"(\.csv)?(\.[A-Za-z0-9]{1,16})?\z"


def restore_captures(archive_df: DataFrame, output_dir: str) -> str:
    """Write each archived file to `output_dir` from the executors, byte for byte.

    File names use only the file ID and original suffix, which prevents path traversal and overlong
    names from long symbols. Symbols are appended to the manifest before the files are written.
    """
    name = F.concat(
        F.lit("capture_"), "file_id", F.regexp_extract("path", SUFFIX_PATTERN, 0)
    ).alias("name")
    manifest_df = archive_df.select(
        name, "symbol", (F.col("content") == "").alias("has_no_bytes")
    )
    manifest_df.write.parquet(f"{output_dir}/{MANIFEST}", "append")
    uri = quote(storage.qualify_path(archive_df.sparkSession, output_dir), safe="/:@")

    def write_partition(rows: Iterable[Row]) -> None:
        fs, root = FileSystem.from_uri(uri)
        for row in rows:
            with fs.open_output_stream(
                f"{root}/{row.name}", compression=None
            ) as stream:
                stream.write(row.content.encode())

    archive_df.select(name, "content").foreachPartition(write_partition)
    return output_dir
