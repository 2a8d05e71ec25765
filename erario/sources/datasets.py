"""Parquet datasets with atomic overwrites, appends and upserts.

Each write creates a numbered subfolder and publishes it with a single rename. Earlier subfolders
are retained, so a crash leaves the last committed state and active readers are unaffected.
Concurrent writers to the same dataset are not supported.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario import schemas
from erario.operators.skew import null_safe_join
from erario.sources import files
from erario.sources.workspace import interim_copy

COMMIT = "commit_no"
DELETED = "is_deleted"
PART = "part"
LAYOUT_FILE = "_layout.json"


def _list_partition_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    split_names = (name.partition("=") for name in files.list_names(spark, folder))
    return sorted(int(number) for name, _, number in split_names if name == prefix)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from joins."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(1)


@dataclass(frozen=True)
class VersionedDataset:
    """A versioned Parquet dataset that supports full and partition-level overwrites.

    The highest ``version=<n>`` subfolder is the current version. Later partition overwrites are
    published as ``patch-<n>=<m>``, and each partition is read from the latest write containing it.
    Unversioned Parquet files and folders can also be read.
    """

    spark: SparkSession
    folder: str
    layout: StructType | None = None
    partition_by: Sequence[str] = ()

    def version(self) -> int:
        """Return the current version, or 0. Older versions and their patches may be expired."""
        return max(
            _list_partition_numbers(self.spark, self.folder, "version"), default=0
        )

    def current_path(self) -> str:
        """Return the path of the current version."""
        return self._writes()[0]

    def is_patched(self) -> bool:
        """Return whether the current version has patches, which are stored outside its folder."""
        return len(self._writes()) > 1

    def schema(self) -> StructType:
        """Return the declared schema, falling back to the schema of the stored data."""
        if self.layout is not None:
            return self.layout
        path = self.current_path()
        if files.exists(self.spark, schema_path := f"{path}/{LAYOUT_FILE}"):
            return StructType.fromJson(
                json.loads(files.read_bytes(self.spark, schema_path))
            )
        return self.spark.read.parquet(
            path, **files.get_listing_options(self.spark, path)
        ).schema

    def read(self) -> DataFrame:
        """Read the current version with its patches applied."""
        paths = self._writes()
        scans = self._patched_scans(paths) if len(paths) > 1 else []
        if scans:
            return reduce(DataFrame.unionByName, scans)
        return self._scan(paths[:1], **files.get_listing_options(self.spark, paths[0]))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically publish the rows as a new version and return a DataFrame that reads it."""
        path = self._publish(f"version={self.version() + 1}", rows)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Atomically overwrite only the top-level partitions present in ``rows``.

        An interrupted in-place overwrite could leave a partition missing until the job is rerun.
        """
        if version := self.version():
            prefix = f"patch-{version}"
            last_patch = max(
                _list_partition_numbers(self.spark, self.folder, prefix), default=0
            )
            self._publish(f"{prefix}={last_patch + 1}", rows)
        elif files.has_data(self.spark, self.folder):
            raise ValueError(
                f"{self.folder} is plain Parquet; copy it into a dataset first"
            )
        else:
            self.replace(rows)

    def _publish(self, name: str, rows: DataFrame) -> str:
        def write(staging: str) -> None:
            rows.write.partitionBy(*self.partition_by).parquet(staging)
            # Save the schema, as partition paths do not preserve a column's type or position.
            files.write_bytes(
                self.spark, f"{staging}/{LAYOUT_FILE}", rows.schema.json().encode()
            )

        path = f"{self.folder}/{name}"
        files.publish(self.spark, path, write)
        return path

    def _writes(self) -> list[str]:
        """Return the paths of the current version and its patches, oldest first."""
        version = self.version()
        if not version:
            return [self.folder]
        prefix = f"patch-{version}"
        patches = [
            f"{prefix}={number}"
            for number in _list_partition_numbers(self.spark, self.folder, prefix)
        ]
        return [f"{self.folder}/{name}" for name in [f"version={version}", *patches]]

    def _patched_scans(self, paths: list[str]) -> list[DataFrame]:
        scans, overwritten = [], set()
        for path in reversed(paths):
            partitions = {
                name for name in files.list_names(self.spark, path) if "=" in name
            }
            if active := sorted(partitions - overwritten):
                scans.append(
                    self._scan([f"{path}/{name}" for name in active], basePath=path)
                )
            overwritten |= partitions
        return scans

    def _scan(self, paths: list[str], **options) -> DataFrame:
        schema = self.schema()
        reader = self.spark.read.options(**options).schema(schema)
        return reader.parquet(*paths).select(*schema.names)


@dataclass(frozen=True)
class AppendLog:
    """An append-only dataset whose writes are idempotent per commit number.

    If ``part`` is set to an integer expression, each commit is partitioned by its value.
    """

    spark: SparkSession
    folder: str
    layout: StructType
    part: Column | None = None

    def commits(self) -> list[int]:
        """Return the existing commit numbers in ascending order."""
        return _list_partition_numbers(self.spark, self.folder, COMMIT)

    def has(self, commit: int) -> bool:
        """Return whether the commit exists."""
        return files.exists(self.spark, self._path(commit))

    def _path(self, commit: int) -> str:
        return f"{self.folder}/{COMMIT}={commit}"

    def append(self, commit: int, rows: DataFrame) -> DataFrame:
        """Append rows under a commit number (e.g. a micro-batch ID) and read that commit back."""
        path = self._path(commit)
        rows = rows.select(*self.layout.names)
        writer = rows.write
        if self.part is not None:
            partitioned_df = rows.withColumn(PART, self.part).hint("rebalance", PART)
            writer = partitioned_df.write.partitionBy(PART)
        files.publish_if_absent(self.spark, path, writer.parquet)
        return self._scan([path])

    def parts_like(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to, without listing other partitions' files."""
        partition_ids = ",".join(
            str(row[0]) for row in rows.select(self.part).distinct().collect()
        )
        pattern = f"{self.folder}/{COMMIT}=*/{PART}={{{partition_ids}}}"
        return self._scan(files.glob_paths(self.spark, pattern))

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.layout)
        return self.spark.read.schema(self.layout).parquet(
            *paths, recursiveFileLookup=True
        )

    def history(self, since: int = 0) -> DataFrame:
        """Read commits from ``since`` onward, with ``commit_no``. Earlier files are not listed."""
        return self.rows_of([commit for commit in self.commits() if commit >= since])

    def rows_of(self, commits: Sequence[int]) -> DataFrame:
        """Read the given commits, including the ``commit_no`` column."""
        schema = schemas.extend(self.layout, **{COMMIT: schemas.LONG})
        paths = [self._path(commit) for commit in commits]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def read(self) -> DataFrame:
        """Read all commits."""
        return self._scan([self._path(commit) for commit in self.commits()])


@dataclass
class KeyedTable:
    """A merge-on-read table with one row per key, updated by writing only changed rows.

    Commits are numbered consecutively from 0. A full snapshot is written every ``snapshot_every``
    commits, which caps how many commits a read merges. Commits before a snapshot may be expired.
    """

    spark: SparkSession
    folder: str
    layout: StructType
    keys: Sequence[str]
    snapshot_every: int = 16

    def __post_init__(self) -> None:
        self._last_seen = -1

    @property
    def _log(self) -> AppendLog:
        schema = schemas.extend(self.layout, **{DELETED: schemas.BOOLEAN})
        return AppendLog(self.spark, self.folder, schema)

    def next_commit(self) -> int:
        """Return the next commit number.

        Searches forward from the last seen commit, so a running stream avoids listing the full log.
        """
        log, last_commit = self._log, self._last_seen
        if not log.has(last_commit):
            last_commit = max(log.commits(), default=-1)
        while log.has(last_commit + 1):
            last_commit += 1
        self._last_seen = last_commit
        return last_commit + 1

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``among``, a DataFrame of key columns.

        The filter is applied before merging commits to avoid shuffling unmatched rows.
        """
        end = self.next_commit()
        commits = range(
            max(end - 1, 0) // self.snapshot_every * self.snapshot_every, end
        )
        df = self._log.rows_of(commits)
        if among is not None:
            df = null_safe_join(df, among, among.columns, "left_semi")
        if len(commits) > 1:
            df = self._newest(df)
        return df.where(~F.col(DELETED)).select(*self.layout.names)

    def upsert(self, commit: int, changes_df: DataFrame) -> None:
        """Upsert rows by key. Rows with ``is_deleted`` set to true delete their key instead."""
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        changes_df = changes_df.select(
            *self.layout.names, DELETED, F.lit(commit).alias(COMMIT)
        )
        if commit > 0 and commit % self.snapshot_every == 0:
            current_df = self.read().withColumns(
                {DELETED: F.lit(False), COMMIT: F.lit(commit - 1)}
            )
            changes_df = self._newest(current_df.unionByName(changes_df)).where(
                ~F.col(DELETED)
            )
        self._log.append(commit, changes_df)

    def merge(
        self,
        commit: int,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``merge_fn`` to the updates and their matching stored rows, then upsert the result.

        ``updates_df`` must contain one row per key.
        """
        if commit == 0:
            self.upsert(commit, updates_df)
            return
        # Materialize the updates to avoid recomputing them and to give Spark their actual size.
        with interim_copy(self.spark, updates_df) as materialized_df:
            current_df = self.read(among=materialized_df.select(*self.keys))
            self.upsert(commit, merge_fn(materialized_df.unionByName(current_df)))

    def _newest(self, rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(COMMIT))
        )
        return rows.withColumn("age", row_number).where(F.col("age") == 1).drop("age")
