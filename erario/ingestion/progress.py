"""Download progress reports: stop reasons, running record counts, missing pages and coverage."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions import page_bodies
from erario.functions.money import sum_or_zero
from erario.ingestion.chains import EXPENSE_CHAIN_KEYS, PageChains
from erario.operators.ordering import with_running_totals, with_predecessor
from erario.operators.skew import SideTable, lookup_join
from erario.sources.workspace import materialize


def summarize_chain_stops(chains: PageChains) -> DataFrame:
    """Return each chain's stop page, stop reason, kept record count and ignored page count."""
    stop_page = (F.col("pages_kept") + 1).cast("int").alias("stop_page")
    return chains.summary().select(
        *chains.keys, stop_page, "stop_reason", "records_kept", "pages_ignored"
    )


def count_page_records(chains: PageChains) -> DataFrame:
    """Count records on each kept expense page, with running totals per agency and per download."""
    chains = replace(chains, pages=materialize(chains.pages))
    n_records = F.col("block_records")
    window = Window.partitionBy(*EXPENSE_CHAIN_KEYS).orderBy("block")
    blocks = chains.kept_blocks().withColumn(
        "agency_before", F.sum(n_records).over(window) - n_records
    )
    blocks = with_running_totals(
        blocks, ["run_at", "ano"], ["codigo", "block"], download=n_records
    )
    block_running_total = F.col("block_running")
    return chains.kept_pages(blocks).select(
        *EXPENSE_CHAIN_KEYS,
        "pagina",
        "n_records",
        (F.col("agency_before") + block_running_total).alias("agency_running"),
        (F.col("download_running") - n_records + block_running_total).alias(
            "run_running"
        ),
    )


def find_refetch_ranges(chains: PageChains) -> DataFrame:
    """Return the page ranges needed to complete each chain without refetching valid pages.

    The ranges cover missing and failed pages before the chain's first empty page. If there is no
    empty page, the last range starts after the last valid page and has a null ``to_page``.
    """
    keys = chains.keys
    page = F.col("pagina")
    end_page = F.col("end_page")
    is_valid = F.col("state") == page_bodies.GOOD
    pages = materialize(chains.pages.select(*keys, "pagina", "state"))
    bounds = SideTable.store(
        pages.groupBy(*keys).agg(
            F.min(F.when(F.col("state") == page_bodies.COMPLETE, page)).alias(
                "end_page"
            ),
            F.max(F.when(is_valid, page)).alias("last_good"),
        )
    )
    is_usable = (page == end_page) | (
        is_valid & (end_page.isNull() | (page < end_page))
    )
    usable_pages = (
        lookup_join(pages, bounds, keys).filter(is_usable).select(*keys, "pagina")
    )
    gaps = with_predecessor(usable_pages, keys, ["pagina"], "previous").select(
        *keys,
        (F.zeroifnull("previous.pagina") + 1).alias("from_page"),
        (page - 1).alias("to_page"),
    )
    open_ranges = bounds.rows.filter(end_page.isNull()).select(
        *keys, F.zeroifnull("last_good") + 1, end_page
    )
    return gaps.filter(F.col("from_page") <= F.col("to_page")).union(open_ranges)


def compute_download_coverage(chains: PageChains, valid_codes: DataFrame) -> DataFrame:
    """Count the valid codes that were completed, truncated or never requested in each download.

    Codes that are not valid in the run's registry, and their records, are counted separately.
    """
    is_valid = F.col("listings").isNotNull()
    n_records = F.col("records_kept")
    is_complete = F.col("stop_reason") == page_bodies.COMPLETE
    valid_codes = materialize(valid_codes)
    downloads = (
        chains.summary()
        .join(valid_codes, ["run_at", "codigo"], "left")
        .groupBy("run_at", "ano")
        .agg(
            F.count_if(is_valid & is_complete).alias("codes_complete"),
            F.count_if(is_valid & ~is_complete).alias("codes_cut_short"),
            F.count_if(~is_valid).alias("codes_not_valid"),
            sum_or_zero(F.when(is_valid, n_records)).alias("records_kept"),
            sum_or_zero(F.when(~is_valid, n_records)).alias("records_left_out"),
        )
    )
    n_unrequested = (
        F.zeroifnull("count") - F.col("codes_complete") - F.col("codes_cut_short")
    )
    return downloads.join(
        valid_codes.groupBy("run_at").count(), "run_at", "left"
    ).select(*downloads.columns, n_unrequested.alias("codes_never_asked"))
