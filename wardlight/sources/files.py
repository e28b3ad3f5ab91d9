"""File utilities that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path that ``glob_paths`` would list, or None, without fetching the others from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def require_paths(spark: SparkSession, patterns: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` if any path or glob pattern has no match."""
    for pattern in patterns:
        if not last_glob_match(spark, pattern):
            raise FileNotFoundError(f"There is no file at {pattern}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_head(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readNBytes(max_bytes)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder. The destination must not already exist."""
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Cannot move {path} to {new_path}")


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it. Fails if the path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


class ManagedFolder:
    """A newly created folder with a random name. These are the only folders that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)
