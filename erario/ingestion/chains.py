"""Validate pagination and select the landed pages that make up a download.

A chain is the page sequence of one paginated request. Responses are deduplicated per page by
highest id, and pages are kept from page 1 until the first missing, empty or failed page.

Response bodies are classified map-side, so only a few numbers per page are shuffled. Pages are then
aggregated in blocks of consecutive page numbers, and the one-row block summaries are combined per
chain, so a very long chain is never sorted in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions import page_bodies
from erario.functions.money import sum_or_zero
from erario.operators.skew import SideTable, lookup_join

REGISTRY_CHAIN_KEYS = ("run_at",)
EXPENSE_CHAIN_KEYS = ("run_at", "ano", "codigo")
PAGES_PER_BLOCK = 1024
MISSING = "missing"


def classify_responses(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` plus each response's page number, id, ``state`` and ``n_records``."""
    with_counts = responses.withColumn(
        "n_records", page_bodies.record_count().cast("bigint")
    )
    state = page_bodies.page_state(F.col("n_records")).alias("state")
    return with_counts.select(*columns, "pagina", "response_id", state, "n_records")


def get_latest_per_page(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate responses, keeping the one with the highest id for each page."""
    page_keys = [*keys, "pagina"]
    value_cols = [
        name for name in responses.columns if name not in (*page_keys, "response_id")
    ]
    latest = F.max(F.struct("response_id", *value_cols)).alias("latest")
    return responses.groupBy(*page_keys).agg(latest).select(*page_keys, "latest.*")


def find_duplicate_pages(responses: DataFrame, keys: Sequence[str]) -> SideTable:
    """The pages that landed more than once, with their ``latest`` id, found from the ids alone."""
    by_page = responses.groupBy(*keys, "pagina")
    page_stats = by_page.agg(
        F.max("response_id").alias("latest"), F.count("*").alias("landings")
    )
    return SideTable.store(page_stats.filter(F.col("landings") > 1))


def select_valid_responses(
    responses: DataFrame,
    summary: SideTable,
    keys: Sequence[str],
    duplicates: SideTable | None = None,
) -> DataFrame:
    """Return the latest response for pages 1 to ``pages_kept`` of each chain in ``summary``.

    Only pages from ``find_duplicate_pages`` need deduplication. There are usually few enough to
    join without shuffling the response bodies.
    """
    response_id = F.col("response_id")
    with_limits = lookup_join(
        responses, summary.select(*keys, "pages_kept"), keys, "inner"
    )
    return (
        lookup_join(
            with_limits,
            duplicates or find_duplicate_pages(responses, keys),
            [*keys, "pagina"],
        )
        .filter(F.col("pagina").between(1, F.col("pages_kept")))
        .filter(response_id == F.coalesce("latest", response_id))
        .select(*responses.columns)
    )


def block_number(pages_per_block: int) -> Column:
    """Return the zero-based block index of ``pagina``."""
    return F.floor((F.col("pagina") - 1) / pages_per_block)


def _flag_reachable_blocks(
    blocks: DataFrame, keys: Sequence[str], pages_per_block: int
) -> DataFrame:
    """Add ``is_reached``, which is true if all pages before the block are present and valid."""
    chain_window = Window.partitionBy(*keys).orderBy("block")
    prior_valid_pages = F.sum("unbroken_pages").over(chain_window) - F.col(
        "unbroken_pages"
    )
    return blocks.withColumn(
        "is_reached", prior_valid_pages == F.col("block") * pages_per_block
    )


def combine_blocks(
    blocks: DataFrame, keys: Sequence[str], pages_per_block: int
) -> DataFrame:
    """Aggregate ``PageChains.blocks`` rows into one ``PageChains.summary`` row per chain."""
    is_reachable = F.col("is_reached")
    pages_kept = sum_or_zero(F.when(is_reachable, F.col("unbroken_pages")))
    stop_state = F.max(F.when(is_reachable, F.col("breaking_state")))
    pages_through_stop = pages_kept + stop_state.isNotNull().cast("int")
    return (
        _flag_reachable_blocks(blocks, keys, pages_per_block)
        .groupBy(*keys)
        .agg(
            pages_kept.alias("pages_kept"),
            sum_or_zero(F.when(is_reachable, F.col("block_records"))).alias(
                "records_kept"
            ),
            F.coalesce(stop_state, F.lit(MISSING)).alias("stop_reason"),
            (F.sum("n_pages") - pages_through_stop).alias("pages_ignored"),
            (F.sum("good_pages") - pages_kept).alias("pages_waiting"),
        )
    )


@dataclass(frozen=True)
class PageChains:
    """Page chains, represented as one classified response per page."""

    pages: DataFrame
    keys: Sequence[str]
    pages_per_block: int = PAGES_PER_BLOCK

    @classmethod
    def of(cls, responses: DataFrame, keys: Sequence[str]) -> Self:
        """Build chains by classifying and deduplicating landed responses."""
        return cls(get_latest_per_page(classify_responses(responses, keys), keys), keys)

    def summary(self) -> DataFrame:
        """Return one row per chain: kept counts, stop reason and page counts after the stop."""
        return combine_blocks(self.blocks(), self.keys, self.pages_per_block)

    def kept_blocks(self) -> DataFrame:
        """Return the blocks containing kept pages, with the record count of those pages."""
        blocks = _flag_reachable_blocks(self.blocks(), self.keys, self.pages_per_block)
        valid_blocks = blocks.filter(
            F.col("is_reached") & (F.col("unbroken_pages") > 0)
        )
        return valid_blocks.select(*self.keys, "block", "block_records")

    def kept_pages(self, blocks: DataFrame) -> DataFrame:
        """Return the kept pages with ``block_running``, the cumulative record count in each block.

        ``blocks`` is ``kept_blocks()``, optionally with extra columns. Joining by block prevents a
        long chain from becoming a hot join key.
        """
        return (
            self._pages_in_blocks()
            .filter("is_unbroken")
            .join(blocks, [*self.keys, "block"])
        )

    def _pages_in_blocks(self) -> DataFrame:
        page_index = F.col("pagina") - 1
        block_window = Window.partitionBy(*self.keys, "block").orderBy("pagina")
        is_valid = F.col("state") == page_bodies.GOOD
        prior_valid_pages = F.count_if(is_valid).over(block_window) - is_valid.cast(
            "int"
        )
        has_valid_prefix = prior_valid_pages == page_index % self.pages_per_block
        return self.pages.withColumn(
            "block", block_number(self.pages_per_block)
        ).withColumns(
            {
                "is_good": is_valid,
                "is_unbroken": has_valid_prefix & is_valid,
                "breaking_state": F.when(has_valid_prefix & ~is_valid, F.col("state")),
                "block_running": F.sum("n_records").over(block_window),
            }
        )

    def blocks(self) -> DataFrame:
        """Return one summary row per chain and block, computed from that block's pages only."""
        in_valid_prefix = F.col("is_unbroken")
        return (
            self._pages_in_blocks()
            .groupBy(*self.keys, "block")
            .agg(
                F.count("*").alias("n_pages"),
                F.count_if("is_good").alias("good_pages"),
                F.count_if(in_valid_prefix).alias("unbroken_pages"),
                F.sum(F.when(in_valid_prefix, F.col("n_records"))).alias(
                    "block_records"
                ),
                F.max("breaking_state").alias("breaking_state"),
            )
        )
