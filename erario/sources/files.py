"""File and folder utilities for any Hadoop file system available to the Spark session."""

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Spark's readers skip names that start with an underscore.
STAGING_NAME = "_draft"


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return the Hadoop ``Path`` class and configuration.

    Cached because a JVM class lookup is slower than most file system operations.
    """
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or []]


def detect_partition_column(spark: SparkSession, path: str) -> str | None:
    """Return a folder's top-level partition column, or None if it is unpartitioned."""
    fs, hadoop_path = _resolve_path(spark, f"{path}/*=*")
    partitions = fs.globStatus(hadoop_path)
    return partitions[0].getPath().getName().partition("=")[0] if partitions else None


def get_listing_options(spark: SparkSession, path: str) -> dict[str, bool]:
    """Return reader options that enable recursive file lookup for unpartitioned paths."""
    return {"recursiveFileLookup": detect_partition_column(spark, path) is None}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's direct children by name in code-point order; empty if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a folder with an entry visible to Spark's readers."""
    if not is_folder(spark, path):
        return exists(spark, path)
    return any(not name.startswith(("_", ".")) for name in list_names(spark, path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Publish atomically by calling ``write`` on a staging path and renaming it to ``path``."""
    with scratch_folder(spark, posixpath.dirname(path), STAGING_NAME) as folder:
        staging_path = f"{folder}/output"
        write(staging_path)
        move(spark, staging_path, path)


def publish_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``publish`` unless ``path`` exists, making retries after a crash idempotent."""
    if exists(spark, path):
        log.info("%s is already published", path)
    else:
        publish(spark, path, write)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, record: dict) -> None:
    """Publish a small record as a single-line JSON file."""
    line = json.dumps(record, default=str).encode() + b"\n"
    publish(spark, path, lambda staging_path: write_bytes(spark, staging_path, line))


def create_temp_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[[], None]]:
    """Create a unique folder that is deleted on exit.

    Returns its path and a cleanup callback that deletes it early.
    """
    folder = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    return folder, cleanup


def create_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique folder that is deleted when the application exits."""
    return create_temp_folder(spark, parent, prefix)[0]


@contextmanager
def scratch_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a unique folder that is deleted when the ``with`` block exits."""
    folder, cleanup = create_temp_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        cleanup()
