"""File and directory operations for any Hadoop-compatible file system."""

import json
import posixpath
import time
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from sessionscore.errors import MissingInputError


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the path's file system, such as ``file`` or ``hdfs``."""
    return _resolve_path(spark, path)[0].getUri().getScheme()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str, remedy: str) -> None:
    """Raise `MissingInputError` if nothing matches the path or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise MissingInputError(f"There is no {what} at {path}. {remedy}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in entries if not name.startswith(("_", ".")))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a directory and its subdirectories."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_partition_numbers(spark: SparkSession, folder: str, label: str) -> list[int]:
    """Return ``n`` for each ``<label>=n`` partition directory, in ascending order."""
    prefix = f"{label}="
    entries = (name for name in names(spark, folder) if name.startswith(prefix))
    return sorted(int(name.removeprefix(prefix)) for name in entries)


def publish(spark: SparkSession, source: str, target: str) -> bool:
    """Publish a directory with a single rename. Skip and return False if the target exists."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        return False
    make_folder(spark, posixpath.dirname(target))
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")
    return True


def set_increasing_mtimes(
    spark: SparkSession, folder: str, entries: Iterable[str]
) -> None:
    """Set file modification times in 1 ms increments, starting from the current time."""
    for mtime_ms, name in enumerate(entries, time.time_ns() // 1_000_000):
        fs, hadoop_path = _resolve_path(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, mtime_ms, -1)


class ManagedFolder:
    """A uniquely named directory owned by this instance. Only such directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        self.moved = False

    def move_to(self, target: str) -> bool:
        """Move the directory to ``target`` using `publish` and return whether it moved."""
        self.moved = publish(self._spark, self.path, target)
        if self.moved:
            self.path = target
        return self.moved

    def discard(self) -> None:
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def discard_on_exit(self) -> None:
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[ManagedFolder]:
    """Yield a new hidden staging directory and delete it on exit unless it was published."""
    staging = ManagedFolder(spark, parent, "_staging")
    try:
        yield staging
    finally:
        if not staging.moved:
            staging.discard()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, values: dict) -> None:
    """Write a small dict to a new single-line JSON file."""
    write_bytes(spark, path, json.dumps(values).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file into a dict."""
    return json.loads(read_bytes(spark, path))
