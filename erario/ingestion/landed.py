"""Parse landed expense pages once, as the shared record source for the ingest jobs."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import schemas
from erario.functions import page_bodies
from erario.functions.batch_names import batch_name
from erario.ingestion.chains import (
    EXPENSE_CHAIN_KEYS,
    PageChains,
    select_valid_responses,
    get_latest_per_page,
    find_duplicate_pages,
)
from erario.ingestion.registry import Registry
from erario.operators.overlap import run_concurrently
from erario.operators.projection import with_columns_once
from erario.operators.skew import SideTable, lookup_join
from erario.sources import tables
from erario.sources.workspace import materialize


@dataclass(frozen=True)
class LandedPages:
    """Materialized responses with ``records`` parsed as maps, plus a summary of each chain.

    Response bodies are read and parsed once. Page validation and deduplication read only the
    metadata columns of the materialized copy and never shuffle the records.
    """

    responses: DataFrame
    chains: SideTable
    repeated: SideTable

    @classmethod
    def parse(cls, responses: DataFrame, valid_codes: SideTable | None = None) -> Self:
        """Parse the responses, optionally filtering to each run's valid codes."""
        if valid_codes is not None:
            responses = lookup_join(
                responses, valid_codes, ["run_at", "codigo"], "left_semi"
            )
        records = F.transform(
            page_bodies.parse_page_records("map<string,string>"), _deduplicate_keys
        )
        n_records = F.array_size("records").cast("bigint")
        classified = with_columns_once(responses, {"records": records}).select(
            *EXPENSE_CHAIN_KEYS,
            "pagina",
            "response_id",
            "fetched_at",
            page_bodies.page_state(n_records).alias("state"),
            n_records.alias("n_records"),
            F.array_distinct(F.flatten(F.transform("records", F.map_keys))).alias(
                "fields"
            ),
            "records",
        )
        materialized = materialize(classified)
        pages = get_latest_per_page(
            materialized.drop("fetched_at", "fields", "records"), EXPENSE_CHAIN_KEYS
        )
        chains, duplicates = run_concurrently(
            materialized.sparkSession,
            lambda: SideTable.store(PageChains(pages, EXPENSE_CHAIN_KEYS).summary()),
            lambda: find_duplicate_pages(materialized, EXPENSE_CHAIN_KEYS),
        )
        return cls(materialized, chains, duplicates)

    @classmethod
    def read(cls, spark: SparkSession, landing_dir: str) -> Self:
        """Read and parse the landed responses for the valid codes in each run's registry."""
        codes = Registry(
            tables.read(spark, landing_dir, tables.REGISTRY_PAGES)
        ).code_table()
        return cls.parse(tables.read(spark, landing_dir, tables.EXPENSE_PAGES), codes)

    def only(self, chains: DataFrame) -> Self:
        """Return a copy restricted to the given chain summary rows."""
        return replace(self, chains=SideTable.store(chains))

    @cached_property
    def kept(self) -> DataFrame:
        """The valid, deduplicated responses, with their batch ``file_name``."""
        pages = select_valid_responses(
            self.responses, self.chains, EXPENSE_CHAIN_KEYS, self.repeated
        )
        return pages.withColumn("file_name", file_name())

    def records(self, *columns: Column | str) -> DataFrame:
        """Explode the kept pages into one row per ``record``, with the given page columns."""
        return self.kept.select(*columns, F.explode("records").alias("record"))


def file_name() -> Column:
    """Return the batch file name for a response or chain."""
    return batch_name(F.col("ano"), F.col("run_at"))


def field_text(field: str) -> Column:
    """Extract a field from ``record``, returning null if it is missing, null or empty."""
    return F.nullif(F.col("record")[field], F.lit(""))


def to_bronze(records: DataFrame) -> DataFrame:
    """Replace the ``record`` map with the eight bronze columns."""
    columns = {field.lower(): field_text(field) for field in schemas.RECORD_FIELDS}
    return records.withColumns(columns).drop("record")


def _deduplicate_keys(record: Column) -> Column:
    """Keep the last value for each key, since JSON objects may contain duplicate keys."""
    keys = F.map_keys(record)
    reversed_entries = F.reverse(F.map_entries(record))
    deduped = F.filter(
        reversed_entries,
        lambda e, i: F.array_position(F.reverse(keys), e["key"]) == i + 1,
    )
    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, record).otherwise(F.map_from_entries(deduped))
