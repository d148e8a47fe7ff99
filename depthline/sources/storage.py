"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class ManagedFolder:
    """A new, uniquely named directory. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = qualify_path(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists or, as a glob, matches any file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_files(spark: SparkSession, path: str) -> int:
    """Recursively count the files at a path or glob, including hidden files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = fs.globStatus(hadoop_path) or ()
    return sum(
        fs.getContentSummary(match.getPath()).getFileCount() for match in matches
    )


def list_empty_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively list the non-hidden zero-byte files at a path or glob. Spark skips these on read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def walk(statuses: Iterable[JavaObject]) -> Iterator[str]:
        for status in statuses:
            is_dir = status.isDirectory()
            if (is_dir or not status.getLen()) and status.getPath().getName()[
                0
            ] not in "_.":
                entry_path = status.getPath()
                yield from (
                    walk(fs.listStatus(entry_path))
                    if is_dir
                    else [entry_path.toString()]
                )

    return walk(fs.globStatus(hadoop_path) or ())


def get_path_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the modification time and total size, used to detect a rewritten file or table."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return modified_at, fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. `target` must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def require_disjoint_paths(
    spark: SparkSession, input_paths: Iterable[str], output_path: str
) -> None:
    """Raise `ValueError` if overwriting `output_path` would delete an input."""
    output_prefix = qualify_path(spark, output_path).rstrip("/") + "/"
    for path in input_paths:
        if f"{qualify_path(spark, path)}/".startswith(output_prefix):
            raise ValueError(f"Output {output_path} would replace the input {path}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
