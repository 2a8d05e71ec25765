"""Compare every query that can be expressed in SQL with its reference SQL, run in DuckDB."""

import inspect

import pytest

from erario import catalog
from erario.agencies import plain_sql as agencies_sql
from erario.agencies import queries as agencies
from erario.audits import plain_sql as audits_sql
from erario.audits import queries as audits
from erario.ingestion import plain_sql as ingestion_sql
from erario.ingestion import queries as ingestion
from erario.learning import plain_sql as learning_sql
from erario.learning import queries as learning
from erario.plans import plain_sql as plans_sql
from erario.plans import queries as plans
from erario.reports import plain_sql as reports_sql
from erario.reports import queries as reports
from erario.sources.csv_batches import NoBatchError
from erario.sources.datasets import VersionedDataset
from erario.streaming import plain_sql as streaming_sql
from erario.streaming import queries as streaming
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    ingestion.ingest_pages_to_bronze: ingestion_sql.INGESTED_RECORDS_SQL,
    ingestion.best_download_assembly: ingestion_sql.ASSEMBLED_RECORDS_SQL,
    ingestion.registry_valid_orgs: ingestion_sql.VALID_CODES_SQL,
    ingestion.page_chain_audit: ingestion_sql.CHAIN_STOPS_SQL,
    ingestion.ingest_page_counts: ingestion_sql.PAGE_COUNTS_SQL,
    ingestion.refetch_plan: ingestion_sql.REFETCH_RANGES_SQL,
    ingestion.download_coverage: ingestion_sql.DOWNLOAD_COVERAGE_SQL,
    ingestion.ingest_union_schema: ingestion_sql.FIELD_COUNTS_SQL,
    ingestion.bronze_csv_scan: ingestion_sql.ARCHIVED_ROWS_SQL,
    plans.bronze_to_silver: plans_sql.LATEST_BATCH_CLEANED_SQL,
    plans.silver_to_warehouse: plans_sql.CONTROL_TOTALS_SQL,
    plans.daily_run: plans_sql.LATEST_DOWNLOAD_CLEANED_SQL,
    plans.seed_load: plans_sql.LOOKUP_COPIES_SQL,
    plans.stg_positive: plans_sql.STAGED_PAYMENTS_SQL,
    plans.int_normalized: plans_sql.NORMALIZED_PAYMENTS_SQL,
    plans.fact_org_year: plans_sql.FACT_SQL,
    plans.dim_org: plans_sql.DIMENSION_SQL,
    plans.mart_rebuild: plans_sql.MODEL_SUMMARY_SQL,
    plans.model_tests: plans_sql.CHECK_OUTCOMES_SQL,
    plans.bronze_to_gold: plans_sql.LATEST_BATCH_FACT_SQL,
    plans.declared_schema_load: plans_sql.DATED_PAYMENTS_SQL,
    plans.new_fields_to_silver: plans_sql.FURTHER_FIELDS_SQL,
    plans.bronze_history_compaction: plans_sql.ROW_VERSIONS_SQL,
    plans.silver_year_upsert: plans_sql.UPSERTED_SILVER_SQL,
    plans.fact_incremental_merge: plans_sql.MERGED_FACT_SQL,
    reports.budget_execution: reports_sql.BUDGET_EXECUTION_SQL,
    reports.ministry_rollup: reports_sql.DRILL_DOWN_SQL,
    audits.bronze_batch_catalog: audits_sql.BATCH_CATALOG_SQL,
    audits.org_name_macro: audits_sql.SPELLINGS_SQL,
    audits.money_parse_strict: audits_sql.MALFORMED_AMOUNTS_SQL,
    audits.misread_decimal_points: audits_sql.INFLATED_AMOUNTS_SQL,
    audits.clean_metrics: audits_sql.CLEANING_COUNTS_SQL,
    audits.bronze_quarantine: audits_sql.REJECTED_ROWS_SQL,
    audits.layer_reconciliation: audits_sql.RECONCILIATION_SQL,
    audits.fact_provenance: audits_sql.PROVENANCE_SQL,
    audits.batch_restatements: audits_sql.RESTATEMENTS_SQL,
    audits.unchanged_batches: audits_sql.RAW_DIFFERENCES_SQL,
    audits.dq_seed_unique: audits_sql.DOUBLE_COUNTING_SQL,
    audits.lookup_coverage: audits_sql.LOOKUP_COVERAGE_SQL,
    audits.fact_dim_orphans: audits_sql.ORPHANS_SQL,
    audits.unregistered_parents: audits_sql.UNREGISTERED_PARENTS_SQL,
    audits.stage_order_violations: audits_sql.STAGE_ORDER_VIOLATIONS_SQL,
    audits.suspected_double_payments: audits_sql.DUPLICATE_PAYMENTS_SQL,
    audits.payment_outliers: audits_sql.OUTLIERS_SQL,
    audits.first_digit_audit: audits_sql.FIRST_DIGITS_SQL,
    audits.monetary_unit_sample: audits_sql.MONETARY_UNIT_SAMPLE_SQL,
    agencies.agency_history: agencies_sql.AGENCY_VERSIONS_SQL,
    agencies.fill_missing_parent: agencies_sql.IMPUTED_PARENTS_SQL,
    agencies.agency_identity_clusters: agencies_sql.AGENCY_CLUSTERS_SQL,
    agencies.ministry_reorg_groups: agencies_sql.PARENT_GROUPS_SQL,
    agencies.lookup_rebuild: agencies_sql.COMPLETE_LOOKUP_SQL,
    agencies.alias_chain_resolution: agencies_sql.RESOLVED_NAMES_SQL,
    learning.agency_trend_forecast: learning_sql.TREND_LINES_SQL,
    streaming.stream_bronze_to_silver: streaming_sql.RECORD_VERSIONS_SQL,
    streaming.stream_latest_snapshot: streaming_sql.NEWEST_BATCH_TOTALS_SQL,
    streaming.stream_page_assembly: streaming_sql.DOWNLOAD_PROGRESS_SQL,
    streaming.stream_fetch_health: streaming_sql.FETCH_HEALTH_SQL,
    streaming.stream_fact_upsert: streaming_sql.FEED_FACT_SQL,
    streaming.stream_weekly_totals: streaming_sql.WEEKLY_TOTALS_SQL,
    streaming.stream_overpayment_alerts: streaming_sql.OVERPAYMENT_ALERTS_SQL,
}

# Queries that fail on empty input, mapped to the exception they raise.
EXPECTED_ERRORS = {
    plans.bronze_to_silver: NoBatchError,
    plans.bronze_to_gold: NoBatchError,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql(spark, small_tables, query):
    assert_matches_sql(query(spark, small_tables), small_tables, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_and_skewed_data(
    spark, odd, as_if_large, query
):
    assert assert_matches_sql(query(spark, odd), odd, REFERENCE_SQL[query]) > 0


@pytest.mark.parametrize("query", catalog.queries().values())
def test_handles_empty_tables(spark, empty_tables, query):
    if query in EXPECTED_ERRORS:
        with pytest.raises(EXPECTED_ERRORS[query]):
            query(spark, empty_tables)
    elif query in REFERENCE_SQL:
        assert_matches_sql(
            query(spark, empty_tables), empty_tables, REFERENCE_SQL[query]
        )
    elif query is plans.data_dictionary:
        assert {row.n_rows for row in query(spark, empty_tables).collect()} == {0}
    else:
        assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    ("query", "stored_rows"),
    [
        (audits.bronze_quarantine, "true"),
        (agencies.agency_history, "true"),
        (ingestion.page_chain_audit, "stop_reason <> 'complete'"),
    ],
)
def test_rerun_does_not_duplicate_stored_rows(spark, odd, tmp_path, query, stored_rows):
    for _ in range(2):
        query(spark, odd, store=str(tmp_path))
    expected_sql = f"FROM ({REFERENCE_SQL[query]}) WHERE {stored_rows}"
    assert_matches_sql(VersionedDataset(spark, str(tmp_path)).read(), odd, expected_sql)


@pytest.mark.parametrize(
    "query",
    [
        plans.new_fields_to_silver,
        plans.bronze_history_compaction,
        ingestion.best_download_assembly,
    ],
)
def test_rerun_on_same_store_writes_no_new_files(spark, odd, tmp_path, query):
    query(spark, odd, store=str(tmp_path))
    initial_files = set(tmp_path.rglob("part-*"))
    assert_matches_sql(
        query(spark, odd, store=str(tmp_path)), odd, REFERENCE_SQL[query]
    )
    assert initial_files == set(tmp_path.rglob("part-*")) != set()


def test_every_query_has_standard_signature_and_docstring():
    for query in catalog.queries().values():
        assert inspect.getfullargspec(query).args == ["spark", "sf_dir"]
        assert inspect.getdoc(query)
