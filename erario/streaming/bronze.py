"""Streaming jobs that process bronze batches as they arrive.

Batches repeat most of a year's rows. Deduplicating in the state store would copy all of silver
there, so these jobs deduplicate against their own Parquet output instead. The output is
partitioned by year or batch and by a hash of the agency, and each micro-batch reads only the
partitions that its rows map to.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.batch_names import batch_year, is_batch
from erario.functions.money import money_sum
from erario.operators.skew import null_safe_join
from erario.plans import cleaning
from erario.plans.batch_order import get_latest_batch_names, get_yearly_batches
from erario.sources.datasets import DELETED, AppendLog
from erario.sources.workspace import interim_copy
from erario.streaming.job import StreamingJob

# The bucket count must not change once a job has written to its folder.
AGENCY_BUCKETS = 8


def _partition_key(column: str, n_buckets: int) -> Column:
    return F.xxhash64(
        F.col(column).isNull(), column, F.pmod(F.xxhash64("orgao"), F.lit(n_buckets))
    )


def _append_new_rows(log: AppendLog, batch_id: int, df: DataFrame) -> DataFrame:
    """Append and return the rows not yet in the log. ``df`` must already be deduplicated."""
    if batch_id == 0:
        return log.append(batch_id, df)
    with interim_copy(log.spark, df) as batch_df:
        existing_df = log.parts_like(batch_df)
        return log.append(
            batch_id, null_safe_join(batch_df, existing_df, df.columns, "left_anti")
        )


class SilverAppend(StreamingJob):
    """Append cleaned, deduplicated rows to silver and quarantine incomplete rows."""

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = AGENCY_BUCKETS
    ):
        super().__init__(spark, folder)
        self.silver = self._log(
            "silver", schemas.SILVER, _partition_key("ano", n_buckets)
        )
        self.rejected = self._log("rejected", cleaning.REJECTED_SCHEMA)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(is_batch())

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.rejected.append(batch_id, cleaning.get_rejected_rows(df))
        _append_new_rows(self.silver, batch_id, cleaning.clean(df))

    def result(self) -> DataFrame:
        return self.silver.read()


class LatestSnapshot(StreamingJob):
    """Maintain agency totals for each year's latest batch, whose rows may arrive out of order."""

    PAYMENTS = schemas.extend(schemas.SILVER, file_name=schemas.TEXT)
    TOTALS = schemas.layout(
        batch_year=schemas.INT,
        orgao=schemas.TEXT,
        file_name=schemas.TEXT,
        total_gastos=schemas.DOUBLE,
        qtd_pagamentos=schemas.LONG,
    )

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = AGENCY_BUCKETS
    ):
        super().__init__(spark, folder)
        self.batches = self._log("batches", schemas.layout(file_name=schemas.TEXT))
        self.payments = self._log(
            "payments", self.PAYMENTS, _partition_key("file_name", n_buckets)
        )
        self.totals = self._table("totals", self.TOTALS, ["file_name", "orgao"])

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(is_batch())

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.batches.append(batch_id, get_yearly_batches(df))
        is_latest = F.col("file_name").isin(
            list(get_latest_batch_names(self.batches.read()).values())
        )

        payments_df = cleaning.clean(df.filter(is_latest), by=["file_name"]).filter(
            F.col("pago") > 0
        )
        updates_df = (
            _append_new_rows(self.payments, batch_id, payments_df)
            .groupBy("file_name", "orgao")
            .agg(
                money_sum("pago").alias("total_gastos"),
                F.count("*").alias("qtd_pagamentos"),
            )
            .withColumn("batch_year", batch_year())
        )
        self.totals.merge(batch_id, updates_df, partial(self._changes, is_latest))

    def result(self) -> DataFrame:
        return self.totals.read()

    def _changes(self, is_latest: Column, partial_totals_df: DataFrame) -> DataFrame:
        """Sum the partial totals and mark totals from superseded batches for deletion."""
        totals_df = partial_totals_df.groupBy("batch_year", "orgao", "file_name").agg(
            money_sum("total_gastos").alias("total_gastos"),
            F.sum("qtd_pagamentos").alias("qtd_pagamentos"),
        )
        superseded_df = self.totals.read().filter(~is_latest)
        return totals_df.unionByName(superseded_df).withColumn(DELETED, ~is_latest)
