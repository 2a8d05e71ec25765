"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``."""

import io
import logging
import math
import posixpath
import re
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from erario.sources import files

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
# Each bucket is read by one task. With one bucket per key, hashing leaves about a third empty.
KEYS_PER_BUCKET = 2
PACKAGE_DIR = Path(__file__).parents[1]

_contexts_with_package = WeakSet()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        files.create_session_folder(spark, tempfile.gettempdir(), "erario")
    )
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for a job with no configured output folder."""
    folder = posixpath.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    log.info("%s goes to %s", prefix, folder)
    return folder


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors' Python workers can import it without installing it."""
    sc = spark.sparkContext
    # A package imported from an archive was already distributed with --py-files.
    if sc in _contexts_with_package or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(PACKAGE_DIR.parent)), source.read_bytes()
            )
    path = f"{files.create_session_folder(spark, get_shared_folder(spark), 'code')}/{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _contexts_with_package.add(sc)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless explicitly configured."""
    was_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    path = f"{folder}/rows"
    # Shuffle files are not reused after the write, so delete them without waiting for GC.
    with _shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoint each iteration of a loop, deleting the previous iteration's files."""

    def __init__(self) -> None:
        self._release: Callable[[], object] = lambda: None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize rows to the shared folder. They may depend on the previous checkpoint."""
        spark = rows.sparkSession
        folder, cleanup = files.create_temp_folder(
            spark, get_shared_folder(spark), "interim"
        )
        materialized_df = _materialize_to_parquet(spark, rows, folder)
        self._release()
        self._release = cleanup
        return materialized_df

    def store_and_measure(
        self, rows: DataFrame, metric: Column
    ) -> tuple[DataFrame, int]:
        """Checkpoint the rows and compute an integer aggregate in the same pass."""
        observation = Observation()
        materialized_df = self.store(rows.observe(observation, metric.alias("measure")))
        return materialized_df, observation.get["measure"] or 0


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows to the shared folder, retaining the files until the application exits.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it gives the
    optimizer actual sizes instead of inherited estimates that compound with each iteration.
    """
    return IterationCheckpointer().store(rows)


def materialize_and_aggregate(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize the rows and compute an integer aggregate in the same pass."""
    return IterationCheckpointer().store_and_measure(rows, metric)


def compute_bucket_count(spark: SparkSession, n_keys: int) -> int:
    """Return the bucket count, assuming a few megabytes per key, capped at the session's limit."""
    return min(
        math.ceil(n_keys / KEYS_PER_BUCKET), int(spark.conf.get(MAX_BUCKETS_SETTING))
    )


def materialize_bucketed(rows: DataFrame, n_buckets: int, key: str) -> DataFrame:
    """Materialize the rows bucketed by ``key`` so that grouping by it avoids a shuffle.

    Input already partitioned to match the buckets produces one file per bucket. Spark reads
    bucketing metadata only from the catalog, so a table is registered and dropped once resolved.
    """
    spark = rows.sparkSession
    name = f"interim_{uuid.uuid4().hex}"
    folder = files.qualify_path(
        spark, files.create_session_folder(spark, get_shared_folder(spark), "interim")
    )
    writer = rows.write.bucketBy(n_buckets, key)
    try:
        with _shuffle_cleanup(spark):
            writer.saveAsTable(
                name, "parquet", path=f"{folder}/rows", compression="zstd"
            )
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def interim_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows for the duration of the ``with`` block, reading them back with ``spark``."""
    with files.scratch_folder(spark, get_shared_folder(spark), "interim") as folder:
        yield _materialize_to_parquet(spark, rows, folder)
