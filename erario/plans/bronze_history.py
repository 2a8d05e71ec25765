"""Compact repeated full snapshots into a single history of row versions.

A version is a maximal run of consecutive batches within a year that contain a raw row the same
number of times. A batch is restored by repeating each version that covers it ``copies`` times.

Duplicates within a batch are rare, so map-side aggregation would make each task buffer its entire
input. Only heavily duplicated rows are pre-aggregated, and parallelism scales with the row count.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario import schemas
from erario.operators.skew import SideTable, build_hot_key_predicate, lookup_join
from erario.plans.batch_order import get_yearly_batches
from erario.sources.datasets import VersionedDataset, create_empty_df
from erario.sources.workspace import materialize

VERSIONS_SCHEMA = schemas.layout(
    batch_year=schemas.INT,
    **dict.fromkeys(schemas.RAW_COLUMNS, schemas.TEXT),
    copies=schemas.LONG,
    first_file=schemas.TEXT,
    last_file=schemas.TEXT,
    is_current=schemas.BOOLEAN,
)
ROW_KEY = ("batch_year", *schemas.RAW_COLUMNS)
# At a few hundred bytes per row, each task sorts tens of megabytes.
ROWS_PER_TASK = 150_000


@dataclass(frozen=True)
class BronzeHistory:
    """Row version history stored in a folder, partitioned by batch year."""

    spark: SparkSession
    folder: str

    @property
    def _dataset(self) -> VersionedDataset:
        return VersionedDataset(
            self.spark, self.folder, VERSIONS_SCHEMA, partition_by=["batch_year"]
        )

    def read(self) -> DataFrame:
        """Return all row versions."""
        return (
            self._dataset.read()
            if self._dataset.version()
            else create_empty_df(self.spark, VERSIONS_SCHEMA)
        )

    def extend(self, bronze: DataFrame) -> None:
        """Merge batches newer than their year's last stored batch; earlier ones are not required.

        Only years with new batches are rewritten. Their current versions act as step 0, just before
        the first new batch, so unchanged rows extend their existing version.
        """
        history_df = self.read()
        watermarks_df = history_df.groupBy("batch_year").agg(
            F.max("last_file").alias("last")
        )
        year_window = Window.partitionBy("batch_year").orderBy("file_name")
        new_batches = SideTable.store(
            _count_batch_rows(bronze)
            .join(watermarks_df, "batch_year", "left")
            .filter(F.col("last").isNull() | (F.col("file_name") > F.col("last")))
            .withColumn("step", F.row_number().over(year_window))
            .withColumn("is_current", F.lead("file_name").over(year_window).isNull())
        )
        if new_batches.is_empty:
            return
        affected_years = [
            row.batch_year for row in new_batches.rows.filter("is_current").collect()
        ]
        history_df = history_df.filter(F.col("batch_year").isin(affected_years))
        incoming_df = lookup_join(bronze, new_batches, ["file_name"], "inner").select(
            *ROW_KEY,
            F.lit(1).alias("copies"),
            F.col("file_name").alias("last_file"),
            "step",
            "is_current",
        )
        current_df = history_df.filter("is_current").withColumns(
            {"step": F.lit(0), "is_current": F.lit(False)}
        )
        n_rows = current_df.count() + new_batches.rows.agg(F.sum("n_rows")).first()[0]
        combined_df = _preaggregate_hot_rows(
            current_df.unionByName(incoming_df, allowMissingColumns=True), n_rows
        )
        versions_df = _merge_consecutive_versions(_deal(combined_df, n_rows))
        self._dataset.replace_partitions(
            history_df.filter(~F.col("is_current")).unionByName(versions_df)
        )

    def restore(self, batches_df: DataFrame) -> DataFrame:
        """Reconstruct the bronze rows of the batches listed in the ``file_name`` column."""
        copy_index = F.explode(F.sequence(F.lit(1), "copies"))
        row_counts_df = self._tallies(self.read(), get_yearly_batches(batches_df))
        return row_counts_df.withColumn("copy", copy_index).select(schemas.BRONZE.names)

    def verify(self, bronze: DataFrame) -> None:
        """Raise unless the history restores every batch exactly, including duplicate rows."""
        count_diffs_df = self._surplus(bronze)
        mismatched_files = (
            count_diffs_df.filter(F.col("surplus") != 0)
            .agg(F.collect_set("file_name"))
            .first()[0]
        )
        if mismatched_files:
            raise ValueError(
                f"the history does not restore {', '.join(sorted(mismatched_files))}"
            )

    def _surplus(self, bronze: DataFrame) -> DataFrame:
        """Return the restored count minus the source batch count for each row on either side.

        Each version is shuffled once, and expanded per batch only after it is co-partitioned with
        the source rows.
        """
        batches = SideTable.store(_count_batch_rows(bronze))
        aggregates = (
            F.zeroifnull(F.sum("n_rows")),
            F.min("file_name"),
            F.max("file_name"),
        )
        n_rows, first_file, last_file = batches.rows.agg(*aggregates).first()
        versions_df = self.read().filter(
            (F.col("last_file") >= first_file) & (F.col("first_file") <= last_file)
        )
        source_df = lookup_join(bronze, batches, ["file_name"], "left_semi")
        source_df = _preaggregate_hot_rows(
            source_df.withColumn("copies", F.lit(-1).cast("long")), n_rows
        )
        versions_df, source_df = (
            _deal(df, 2 * n_rows) for df in (versions_df, source_df)
        )
        combined_df = self._tallies(versions_df, batches).unionByName(source_df)
        # Sort by amounts first: they distinguish rows in fewer comparisons than years and names.
        batch_row_window = Window.partitionBy(*reversed(schemas.BRONZE.names))
        return combined_df.select(
            "file_name", F.sum("copies").over(batch_row_window).alias("surplus")
        )

    @staticmethod
    def _tallies(versions_df: DataFrame, batches: DataFrame | SideTable) -> DataFrame:
        return (
            lookup_join(versions_df, batches, ["batch_year"], "inner")
            .filter(F.col("file_name").between(F.col("first_file"), F.col("last_file")))
            .select(*schemas.BRONZE.names, "copies")
        )


def _count_batch_rows(bronze: DataFrame) -> DataFrame:
    """Return the output of ``get_yearly_batches`` with each batch's row count in ``n_rows``."""
    batch_counts_df = materialize(
        bronze.groupBy("file_name").agg(F.count("*").alias("n_rows"))
    )
    return get_yearly_batches(batch_counts_df).join(batch_counts_df, "file_name")


def _preaggregate_hot_rows(rows: DataFrame, n_rows: int) -> DataFrame:
    """Sum ``copies`` for raw rows with enough duplicates to overload a task."""
    is_hot = build_hot_key_predicate(rows, schemas.RAW_COLUMNS, n_rows)
    if is_hot is None:
        return rows
    hot_groups = rows.filter(is_hot).groupBy(rows.drop("copies").columns)
    return rows.filter(~is_hot).unionByName(
        hot_groups.agg(F.sum("copies").alias("copies"))
    )


def _deal(rows: DataFrame, n_rows: int) -> DataFrame:
    """Hash-partition by the raw columns, using enough partitions to sort ``n_rows`` in total."""
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(min_partitions, math.ceil(n_rows / ROWS_PER_TASK)), *schemas.RAW_COLUMNS
    )


def _merge_consecutive_versions(steps_df: DataFrame) -> DataFrame:
    """Merge consecutive steps in which a row has the same count. All windows share one sort.

    A step is identified by its ``last_file``; only stored versions already have a ``first_file``.
    """
    row_window = Window.partitionBy(*ROW_KEY).orderBy("step")
    counts_df = steps_df.withColumns(
        {
            "before": F.sum("copies").over(row_window.rangeBetween(-1, -1)),
            "now": F.sum("copies").over(row_window.rangeBetween(0, 0)),
            "after": F.sum("copies").over(row_window.rangeBetween(1, 1)),
            "is_repeat": F.lag("step").over(row_window).eqNullSafe(F.col("step")),
        }
    )
    is_start, is_end = (
        ~F.col("now").eqNullSafe(F.col(column)) for column in ("before", "after")
    )
    boundaries_df = counts_df.filter(~F.col("is_repeat") & (is_start | is_end))
    start_file = F.coalesce("first_file", "last_file")
    first_file = F.when(is_start, start_file).otherwise(
        F.lag(start_file).over(row_window)
    )
    versions_df = boundaries_df.withColumns(
        {"copies": F.col("now"), "first_file": first_file}
    ).filter(is_end)
    return versions_df.select(VERSIONS_SCHEMA.names)
