"""Incrementally merge batches into a stored fact table with inserts, updates and deletes.

Each batch is a full snapshot of one year, so it is merged by diffing it against that year's
previous snapshot. A window over each key compares consecutive snapshots, which applies several
batches in order in a single pass and writes only the keys that changed.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.batch_names import batch_year
from erario.functions.money import cents_sort_key
from erario.operators.skew import build_hot_key_predicate, lookup_join
from erario.plans import cleaning, models
from erario.plans.batch_order import get_yearly_batches
from erario.schemas import EXACT_TOTAL
from erario.sources.datasets import COMMIT, DELETED, AppendLog, KeyedTable
from erario.sources.workspace import materialize, materialize_and_aggregate

log = logging.getLogger(__name__)

BATCHES_PER_COMMIT = 32
# Target rows to clean and aggregate per task. Must fit several salted slices of hot keys.
ROWS_PER_TASK = 50_000
ROWS_PER_SLICE = ROWS_PER_TASK // 20
SAMPLED_SHARE = 0.01
ACTIONS = ("inserted", "updated", "deleted")
MERGED_FACT_SCHEMA = schemas.extend(
    schemas.FACT[:5], changed_in=schemas.TEXT, **{EXACT_TOTAL: schemas.EXACT}
)
LEDGER = schemas.layout(file_name=schemas.TEXT, **dict.fromkeys(ACTIONS, schemas.LONG))
SKIPPED_SCHEMA = schemas.layout(file_name=schemas.TEXT, superseded_by=schemas.TEXT)


@dataclass(frozen=True)
class MergedFact:
    """A fact table stored in a folder, with a ledger of the batches merged into it.

    A commit's ledger entry is written ahead of its rows and takes effect only once they are stored.
    If a run fails between the two writes, the same batches are replayed under the same commit ID.
    """

    spark: SparkSession
    folder: str

    @property
    def table(self) -> KeyedTable:
        """The underlying fact table."""
        return KeyedTable(
            self.spark, f"{self.folder}/fact", MERGED_FACT_SCHEMA, schemas.FACT_KEY
        )

    @property
    def _ledger(self) -> AppendLog:
        return AppendLog(self.spark, f"{self.folder}/ledger", LEDGER)

    @property
    def _skipped(self) -> AppendLog:
        return AppendLog(self.spark, f"{self.folder}/skipped", SKIPPED_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current fact rows, each with the batch that last changed it."""
        return self.table.read().drop(EXACT_TOTAL)

    def skipped_batches(self) -> DataFrame:
        """Return the late-arriving batches, each with the newer batch that superseded it."""
        return self._skipped.read()

    def applied_batches(self) -> DataFrame:
        """Return the merged batches with their inserted, updated and deleted row counts."""
        return (
            self._ledger.history()
            .filter(F.col(COMMIT) < self.table.next_commit())
            .drop(COMMIT)
        )

    def merge(
        self,
        bronze: DataFrame,
        lookup: DataFrame,
        batches_per_commit: int = BATCHES_PER_COMMIT,
    ) -> list[str]:
        """Merge batches newer than the last merged batch of their year and return their names.

        A late-arriving older batch would overwrite newer data, so it is only recorded as skipped.
        """
        merged_names = []
        if interrupted_names := self._interrupted():
            merged_names += self._commit(bronze, lookup, interrupted_names)
        if self.table.next_commit():
            self._record_skipped(bronze)
        while names := self._pending(bronze, batches_per_commit):
            merged_names += self._commit(bronze, lookup, names)
            if len(names) < batches_per_commit:
                break
        return merged_names

    def _interrupted(self) -> list[str]:
        entries = self._ledger.history(since=self.table.next_commit())
        return sorted(entry.file_name for entry in entries.collect())

    def _with_last_merged(self, bronze: DataFrame) -> DataFrame:
        applied_by_year = self.applied_batches().groupBy(
            batch_year().alias("batch_year")
        )
        last_merged = applied_by_year.agg(F.max("file_name").alias("last"))
        return get_yearly_batches(bronze).join(last_merged, "batch_year", "left")

    def _pending(self, bronze: DataFrame, limit: int) -> list[str]:
        is_newer = F.col("last").isNull() | (F.col("file_name") > F.col("last"))
        pending = self._with_last_merged(bronze).filter(is_newer)
        return [batch.file_name for batch in pending.orderBy("file_name").take(limit)]

    def _record_skipped(self, bronze: DataFrame) -> None:
        late = (
            self._with_last_merged(bronze)
            .filter(F.col("file_name") < F.col("last"))
            .join(self.applied_batches(), "file_name", "left_anti")
            .join(self.skipped_batches(), "file_name", "left_anti")
            .withColumnRenamed("last", "superseded_by")
        )
        if not late.isEmpty():
            for batch in self._skipped.append(
                len(self._skipped.commits()), late
            ).toLocalIterator():
                log.warning("%s is skipped: the newer %s is already merged", *batch)

    def _commit(
        self, bronze: DataFrame, lookup: DataFrame, names: list[str]
    ) -> list[str]:
        commit_id = self.table.next_commit()
        steps = _build_merge_steps(self.spark, names)
        stored = self.table.read(among=steps.select("ano"))
        history = materialize(
            _build_key_histories(stored, bronze, lookup, names, steps)
        )
        entries = self._ledger.append(commit_id, _count_merge_actions(history, steps))
        self.table.upsert(commit_id, _compute_net_changes(history))
        for entry in sorted(entries.collect()):
            log.info("%s: %d inserted, %d updated, %d deleted", *entry)
        return names


def _build_merge_steps(spark: SparkSession, names: list[str]) -> DataFrame:
    """Number each year's snapshots: step 0 is the stored state, followed by one step per batch."""
    batches = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(names)).alias("file_name")
    )
    batches = batches.withColumn("ano", batch_year())
    initial_steps = batches.select("ano").distinct()
    window = Window.partitionBy("ano").orderBy(F.asc_nulls_first("file_name"))
    return batches.unionByName(initial_steps, allowMissingColumns=True).withColumns(
        {
            "step": F.row_number().over(window) - 1,
            "next_file": F.lead("file_name").over(window),
        }
    )


def _find_hot_keys(sample: DataFrame) -> DataFrame:
    """Return hashes of keys larger than one slice, with the slice count for their largest batch."""
    return (
        cleaning.cast_to_silver(sample, "file_name")
        .groupBy(F.xxhash64(*schemas.FACT_KEY).alias("key"), "file_name")
        .agg((F.count("*") / SAMPLED_SHARE / ROWS_PER_SLICE).alias("load"))
        .groupBy("key")
        .agg(F.sum("load").alias("total"), F.ceil(F.max("load")).alias("n_slices"))
        .filter(F.col("total") > 1)
        .drop("total")
    )


def _clean_and_partition_by_key(raw: DataFrame) -> tuple[DataFrame, int]:
    """Return each batch's cleaned rows, partitioned by fact key and ``slice``, and the task count.

    ``slice`` is a salt. Small keys use a single value, while hot keys are salted by batch and by a
    hash of the cleaned row, which colocates duplicates. Heavily repeated rows are deduplicated
    first. Sizes are estimated from a sample and affect only partitioning, never the result.
    """
    rows = raw.filter(F.col("orgao").isNotNull()).select(schemas.BRONZE.names)
    sample, n_sampled = materialize_and_aggregate(
        rows.sample(SAMPLED_SHARE, seed=0), F.count("*")
    )
    min_partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        min_partitions, math.ceil(n_sampled / SAMPLED_SHARE / ROWS_PER_TASK)
    )

    def salt_and_repartition(df):
        keyed = df.withColumn("key", F.xxhash64(*schemas.FACT_KEY))
        salt = F.xxhash64("file_name", F.pmod(F.xxhash64(*df.columns), "n_slices"))
        return (
            lookup_join(keyed, _find_hot_keys(sample), ["key"])
            .withColumn("slice", F.when(F.col("n_slices").isNull(), 0).otherwise(salt))
            .drop("key", "n_slices")
            .repartition(n_partitions, *schemas.FACT_KEY, "slice")
        )

    is_hot = build_hot_key_predicate(sample, schemas.RAW_COLUMNS, n_sampled)
    if is_hot is not None:
        rows = rows.filter(~is_hot).unionByName(rows.filter(is_hot).distinct())
    return (
        cleaning.clean(rows, by=["file_name"], deal=salt_and_repartition),
        n_partitions,
    )


def _build_fact_snapshots(
    stored: DataFrame, raw: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Union the stored rows with each batch's fact snapshot, both partitioned by fact key."""
    cleaned, n_partitions = _clean_and_partition_by_key(raw)

    def partition_by_key(df):
        return df.repartition(n_partitions, *schemas.FACT_KEY)

    paid = cleaned.filter(F.col("pago") > 0)
    by = ["orgao_superior", "ano", "file_name"]
    facts = models.aggregate_payments(
        paid, lookup, by, spread_by=["slice"], deal=partition_by_key
    )
    return partition_by_key(stored).unionByName(
        facts.withColumn("changed_in", F.col("file_name")), allowMissingColumns=True
    )


def _build_key_histories(
    stored: DataFrame,
    bronze: DataFrame,
    lookup: DataFrame,
    names: list[str],
    steps: DataFrame,
) -> DataFrame:
    """Return a row per key and snapshot, with its merge action and any delete by the next batch."""
    states = _build_fact_snapshots(
        stored, bronze.filter(F.col("file_name").isin(names)), lookup
    )
    states = states.withColumn("state", F.struct("ano", "file_name")).join(
        F.broadcast(
            steps.select(
                F.struct("ano", "file_name").alias("state"), "step", "next_file"
            )
        ),
        "state",
    )

    w = Window.partitionBy(*schemas.FACT_KEY).orderBy("step")
    step = F.col("step")
    measures = F.struct(cents_sort_key(EXACT_TOTAL), "qtd_pagamentos")
    action = (
        F.when(step == 0, None)
        .when(~F.lag(step).over(w).eqNullSafe(step - 1), "inserted")
        .when(F.lag(measures).over(w) != measures, "updated")
    )
    return states.withColumns(
        {
            "action": action,
            "deleted_by": F.when(
                ~F.lead(step).over(w).eqNullSafe(step + 1), F.col("next_file")
            ),
            "is_final": F.lead(step).over(w).isNull(),
        }
    ).select(
        *schemas.FACT_KEY,
        "file_name",
        "action",
        "deleted_by",
        "is_final",
        F.last(_upserted_row_expr(), ignorenulls=True).over(w).alias("written"),
    )


def _upserted_row_expr() -> Column:
    is_written = (F.col("step") == 0) | F.col("action").isNotNull()
    value_columns = [
        name for name in MERGED_FACT_SCHEMA.names if name not in schemas.FACT_KEY
    ]
    return F.when(is_written, F.struct("step", *value_columns))


def _compute_net_changes(history: DataFrame) -> DataFrame:
    latest = history.filter("is_final").select(
        *schemas.FACT_KEY, "written.*", F.col("deleted_by").isNotNull().alias(DELETED)
    )
    return latest.filter(F.col(DELETED) | (F.col("step") > 0))


def _count_merge_actions(history: DataFrame, steps: DataFrame) -> DataFrame:
    actions = (
        history.select("file_name", "action")
        .union(history.select("deleted_by", F.lit("deleted")))
        .union(steps.select("file_name", F.lit(None)))
    )
    counts = [F.count_if(F.col("action") == action).alias(action) for action in ACTIONS]
    return (
        actions.filter(F.col("file_name").isNotNull()).groupBy("file_name").agg(*counts)
    )
