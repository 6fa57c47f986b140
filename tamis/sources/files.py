"""File and folder utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

_COMPLETION_MARKER = "_SUCCESS"


class DataFile(NamedTuple):
    """File metadata: name, size in bytes and modification time in epoch milliseconds."""

    name: str
    size: int
    modified: int


def child(folder: str, *segments: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, as PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder. Only this folder is deleted when the application exits."""
    folder = child(parent, f"scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, child(folder, _COMPLETION_MARKER))


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subfolders that have a ``_SUCCESS`` marker."""
    fs, pattern = _resolve_hadoop_path(spark, child(folder, "*", _COMPLETION_MARKER))
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Recursively list files at or under the path, excluding hidden files that Spark ignores."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    files = []
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        files.append(DataFile(name, status.getLen(), status.getModificationTime()))
    return sorted(file for file in files if not file.name.startswith(("_", ".")))


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write a small value, such as a manifest, to a JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file, returning None if it is missing or malformed (e.g. a partial write)."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def get_data_size(spark: SparkSession, folder: str) -> int:
    """Return the size in bytes of a folder's data files; markers and checksums do not add to it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()
