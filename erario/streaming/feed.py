"""Streaming jobs over the feed of dated records.

The state store holds only the record ids seen so far. Each micro-batch of new records is aggregated
and merged into the stored rows of the affected groups, however old those groups are.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario import schemas
from erario.functions.money import (
    as_double,
    exact_sum,
    money_sum,
    cents_sort_key,
    total,
)
from erario.plans import dated_feed, models
from erario.sources.datasets import DELETED
from erario.streaming.job import StatefulJob, deduplicate_stream

LATE_AFTER_DAYS = 30


class FactUpsert(StatefulJob):
    """Upsert valid records into the fact table and quarantine invalid ones."""

    def __init__(self, spark: SparkSession, folder: str, lookup: DataFrame):
        super().__init__(spark, folder)
        self.lookup = lookup
        self.quarantine = self._log("quarantine", dated_feed.REJECTED_SCHEMA)
        self.fact = self._table("fact", schemas.EXACT_FACT, schemas.FACT_KEY)

    def transform(self, source: DataFrame) -> DataFrame:
        return deduplicate_stream(source, "record_id")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_id, dated_feed.get_rejected_records(batch_df))
        entries = dated_feed.parse_entries(batch_df).withColumn(
            "ano", F.year("data_referencia")
        )
        combine = partial(models.combine_measures, keys=schemas.FACT_KEY)
        self.fact.merge(batch_id, models.fact(entries, self.lookup), combine)

    def result(self) -> DataFrame:
        return self.fact.read().drop(schemas.EXACT_TOTAL)


class WeeklyTotals(StatefulJob):
    """Maintain weekly totals per parent agency, counting and storing late records separately."""

    LATE_ENTRIES = schemas.layout(
        record_id=schemas.LONG,
        published_at=schemas.UTC_TIME,
        orgao=schemas.TEXT,
        orgao_superior=schemas.TEXT,
        data_referencia=schemas.DATE,
        pago=schemas.DOUBLE,
    )
    WEEKS = schemas.layout(
        week_start=schemas.DATE,
        orgao_superior=schemas.TEXT,
        n_on_time=schemas.LONG,
        total_on_time=schemas.DOUBLE,
        n_late=schemas.LONG,
        total_late=schemas.DOUBLE,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.late_entries = self._log("late_entries", self.LATE_ENTRIES)
        self.weeks = self._table("weeks", self.WEEKS, ["week_start", "orgao_superior"])

    def transform(self, source: DataFrame) -> DataFrame:
        entries = dated_feed.parse_entries(source).select(*self.LATE_ENTRIES.names)
        delay = F.date_diff(F.col("published_at").cast("date"), "data_referencia")
        return deduplicate_stream(entries, "record_id").withColumns(
            {
                "week_start": F.trunc("data_referencia", "week"),
                "is_late": delay > LATE_AFTER_DAYS,
            }
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.late_entries.append(batch_id, batch_df.filter("is_late"))
        batch_aggs, merge_aggs = [], []
        for status, condition in (
            ("on_time", ~F.col("is_late")),
            ("late", F.col("is_late")),
        ):
            count_col = f"n_{status}"
            total_col = f"total_{status}"
            paid = F.when(condition, F.col("pago"))
            batch_aggs += [
                F.count_if(condition).alias(count_col),
                money_sum(paid).alias(total_col),
            ]
            merge_aggs += [
                F.sum(count_col).alias(count_col),
                money_sum(total_col).alias(total_col),
            ]
        keys = self.weeks.keys
        batch_totals = batch_df.groupBy(*keys).agg(*batch_aggs)
        self.weeks.merge(
            batch_id, batch_totals, lambda df: df.groupBy(*keys).agg(*merge_aggs)
        )

    def result(self) -> DataFrame:
        return self.weeks.read()


class OverpaymentAlerts(StatefulJob):
    """Track the first date per agency and year when the total paid exceeded the total liquidated.

    Daily sums are stored, so a late entry requires reprocessing at most 366 rows.
    """

    AGENCY_YEAR = schemas.layout(orgao=schemas.TEXT, ano=schemas.INT)
    DAYS = schemas.extend(
        AGENCY_YEAR,
        data_referencia=schemas.DATE,
        pago=schemas.EXACT,
        liquidado=schemas.EXACT,
    )
    ALERTS = schemas.extend(
        AGENCY_YEAR,
        alert_date=schemas.DATE,
        pago_to_date=schemas.DOUBLE,
        liquidado_to_date=schemas.DOUBLE,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = self._table(
            "days", self.DAYS, [*self.AGENCY_YEAR.names, "data_referencia"]
        )
        self.alerts = self._table("alerts", self.ALERTS, self.AGENCY_YEAR.names)

    def transform(self, source: DataFrame) -> DataFrame:
        entries = dated_feed.parse_entries(source).filter(
            F.col("liquidado").isNotNull()
        )
        entries = entries.withColumn("ano", F.year("data_referencia"))
        return deduplicate_stream(
            entries.select("record_id", *self.DAYS.names), "record_id"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.merge(batch_id, self._by_day(batch_df, exact_sum), self._by_day)
        daily_totals = self.days.read(
            among=batch_df.select(*self.alerts.keys).distinct()
        )
        self.alerts.upsert(batch_id, self._first_overpayments(daily_totals))

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _by_day(
        self, df: DataFrame, sum_func: Callable[[str], Column] = total
    ) -> DataFrame:
        sums = [sum_func(column).alias(column) for column in ("pago", "liquidado")]
        return df.groupBy(*self.days.keys).agg(*sums)

    def _first_overpayments(self, daily_totals: DataFrame) -> DataFrame:
        """Return one row per agency and year: its alert, or a tombstone for any previous alert."""
        running_window = Window.partitionBy(*self.alerts.keys).orderBy(
            "data_referencia"
        )
        running_totals = daily_totals.withColumns(
            {
                column: total(column, over=running_window)
                for column in ("pago", "liquidado")
            }
        )
        alert = F.struct(
            F.col("data_referencia").alias("alert_date"),
            as_double("pago").alias("pago_to_date"),
            as_double("liquidado").alias("liquidado_to_date"),
        )
        first_alert = F.min(
            F.when(cents_sort_key("pago") > cents_sort_key("liquidado"), alert)
        ).alias("first")
        return (
            running_totals.groupBy(*self.alerts.keys)
            .agg(first_alert)
            .select(
                *self.alerts.keys, "first.*", F.col("first").isNull().alias(DELETED)
            )
        )
