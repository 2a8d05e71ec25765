"""Download job: fetch API pages on the executors and write raw responses to the landing zone.

A chain's length is unknown until an empty page is returned, so pages are requested in rounds. Each
round splits the next pages of every open chain into ranges, and a task fetches a range until a page
has no records. A short chain ends within its first range. A long chain is spread across all
connections, at the cost of one extra request per connection.
"""

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import schemas
from erario.functions import page_bodies
from erario.ingestion.chains import (
    EXPENSE_CHAIN_KEYS,
    REGISTRY_CHAIN_KEYS,
    classify_responses,
)
from erario.ingestion.registry import Registry
from erario.operators.ordering import IDS_PER_PARTITION
from erario.sources import files, service, tables
from erario.sources.service import ApiClient
from erario.sources.workspace import materialize_and_aggregate

log = logging.getLogger(__name__)

DEFAULT_CONNECTIONS = 8
INITIAL_RANGE_PAGES = 64
MAX_RANGE_PAGES = 4096
MAX_BUFFERED_PAGES = 64
NON_EMPTY_PAGE_PATTERN = re.compile(r"\s*\[\s*\{")

# Response columns appended to each page range row, with their Spark and Arrow types.
RESPONSE_FIELDS = {
    "pagina": (schemas.INT, pa.int32()),
    "http_status": (schemas.INT, pa.int32()),
    "body_text": (schemas.TEXT, pa.string()),
    "fetched_at": (schemas.UTC_TIME, pa.timestamp("us")),
}


@dataclass(frozen=True)
class PaginatedResource:
    """A paginated API resource: its endpoint, landing table and chain key columns."""

    endpoint: str
    table: str
    keys: Sequence[str]


REGISTRY = PaginatedResource(
    service.REGISTRY_ENDPOINT, tables.REGISTRY_PAGES, REGISTRY_CHAIN_KEYS
)
EXPENSES = PaginatedResource(
    service.EXPENSE_ENDPOINT, tables.EXPENSE_PAGES, EXPENSE_CHAIN_KEYS
)


@dataclass(frozen=True)
class Download:
    """A download run into ``landing_dir``, using at most ``connections`` concurrent connections.

    The registry and each year's expenses are published to their tables only after fetching ends.
    Rerunning fetches only the data that has not landed yet.
    """

    spark: SparkSession
    remote: ApiClient
    landing_dir: str
    run_at: datetime
    connections: int = DEFAULT_CONNECTIONS
    first_stretch_pages: int = INITIAL_RANGE_PAGES

    def run(self, year: int) -> DataFrame:
        """Land the registry, then land and return the year's expense pages for all valid codes."""
        return self.land_expenses(Registry(self.land_registry()).valid_codes(), year)

    def land_registry(self) -> DataFrame:
        """Land the registry pages. An incomplete download raises and publishes nothing."""

        def fetch(staging_dir: str) -> None:
            self._fetch(
                staging_dir, REGISTRY, self.spark.range(1).select(self._run_at()), {}
            )
            registry = Registry(self._landed(REGISTRY, f"{staging_dir}/*"))
            registry.report_broken_runs()
            if not registry.complete_runs():
                raise ConnectionError(
                    "the registry download broke before its last page"
                )

        return self._publish(REGISTRY, f"{self.run_at:%Y%m%d_%H%M%S}", fetch)

    def land_expenses(self, codes: DataFrame, year: int) -> DataFrame:
        """Land the expense pages for each ``codigo``; an error stops only that code's chain."""
        chains = codes.select(
            self._run_at(), F.lit(year).alias("ano"), "codigo"
        ).distinct()
        parameters = {
            "ano": F.col("ano"),
            "orgaoSuperior": F.col("codigo"),
            "tamanhoPagina": F.lit(service.PAGE_SIZE),
        }
        fetch = partial(
            self._fetch, listing=EXPENSES, chains=chains, parameters=parameters
        )
        return self._publish(EXPENSES, f"{self.run_at:%Y%m%d_%H%M%S}_{year}", fetch)

    def _run_at(self) -> Column:
        return F.lit(self.run_at.isoformat()).cast(schemas.UTC_TIME).alias("run_at")

    def _landed(self, listing: PaginatedResource, path: str) -> DataFrame:
        reader = self.spark.read.schema(tables.TABLE_SCHEMAS[listing.table])
        return reader.parquet(path, recursiveFileLookup=True)

    def _publish(
        self, listing: PaginatedResource, label: str, fetch: Callable[[str], None]
    ) -> DataFrame:
        path = f"{tables.path(self.landing_dir, listing.table)}/run_{label}"
        files.publish_if_absent(self.spark, path, fetch)
        return self._landed(listing, path)

    def _last_id(self, listing: PaginatedResource) -> int:
        path = tables.path(self.landing_dir, listing.table)
        if not files.exists(self.spark, path):
            return 0
        return self._landed(listing, path).agg(F.max("response_id")).first()[0] or 0

    def _fetch(
        self,
        staging_dir: str,
        listing: PaginatedResource,
        chains: DataFrame,
        parameters: Mapping[str, Column],
    ) -> None:
        """Fetch pages into the staging directory in rounds until no chain remains open."""
        first_id = self._last_id(listing) + 1
        page_offset = 0
        n_ranges, range_size = 1, self.first_stretch_pages
        while True:
            page_ranges = _build_page_ranges(
                chains, parameters, page_offset, n_ranges, range_size
            )
            responses = self._responses(listing, page_ranges).withColumn(
                "response_id", F.monotonically_increasing_id() + first_id
            )
            round_dir = f"{staging_dir}/after_page_{page_offset}"
            responses.select(*tables.TABLE_SCHEMAS[listing.table].names).write.parquet(
                round_dir
            )

            open_chains = _find_open_chains(
                self._landed(listing, round_dir), listing.keys
            )
            chains, n_open = materialize_and_aggregate(open_chains, F.count("*"))
            page_offset += n_ranges * range_size
            log.info(
                "%s: %d chains go on after page %d",
                listing.endpoint,
                n_open,
                page_offset,
            )
            if not n_open:
                return
            first_id += self.connections * IDS_PER_PARTITION
            n_ranges = self.connections
            range_size = min(page_offset, MAX_RANGE_PAGES)

    def _responses(
        self, listing: PaginatedResource, page_ranges: DataFrame
    ) -> DataFrame:
        response_types = {
            name: spark_type for name, (spark_type, _) in RESPONSE_FIELDS.items()
        }
        return page_ranges.repartition(self.connections).mapInArrow(
            partial(_fetch_page_ranges, self.remote, listing.endpoint),
            schemas.extend(page_ranges.schema, **response_types),
        )


def _build_page_ranges(
    chains: DataFrame,
    parameters: Mapping[str, Column],
    offset: int,
    n_ranges: int,
    range_size: int,
) -> DataFrame:
    """Build ``n_ranges`` ranges of ``range_size`` pages per chain, after page ``offset``."""
    starts = F.sequence(
        F.lit(offset + 1), F.lit(offset + n_ranges * range_size), F.lit(range_size)
    )
    query_parts = (
        part for name, value in parameters.items() for part in (F.lit(name), value)
    )
    return chains.select(
        "*",
        F.create_map(*(part.cast("string") for part in query_parts))
        .cast("map<string,string>")
        .alias("parameters"),
        F.explode(starts).alias("first_page"),
        F.lit(range_size).alias("length"),
    )


def _fetch_page_ranges(
    remote: ApiClient, endpoint: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    new_fields = [
        (name, arrow_type) for name, (_, arrow_type) in RESPONSE_FIELDS.items()
    ]
    for batch in batches:
        pages = (
            page
            for row in batch.to_pylist()
            for page in _fetch_page_range(remote, endpoint, row)
        )
        for chunk in batched(pages, MAX_BUFFERED_PAGES):
            yield pa.RecordBatch.from_pylist(
                list(chunk), pa.schema([*batch.schema, *new_fields])
            )


def _fetch_page_range(
    remote: ApiClient, endpoint: str, page_range: dict
) -> Iterator[dict]:
    """Yield the responses for a page range, up to and including the first failed or empty page."""
    for page in range(
        page_range["first_page"], page_range["first_page"] + page_range["length"]
    ):
        status, body = remote.get(
            endpoint, dict(page_range["parameters"], pagina=str(page))
        )
        yield page_range | dict(
            zip(RESPONSE_FIELDS, (page, status, body, datetime.now(UTC)))
        )
        if not service.is_success(status) or not NON_EMPTY_PAGE_PATTERN.match(
            body or ""
        ):
            return


def _find_open_chains(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_open = F.every(F.col("state") == page_bodies.GOOD).alias("is_open")
    chain_statuses = classify_responses(responses, keys).groupBy(*keys).agg(is_open)
    return chain_statuses.filter("is_open").select(*keys)
