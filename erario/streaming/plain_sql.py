"""DuckDB reference queries that tests use to verify each streaming job's final output."""

from erario.functions.plain_sql import parse_day_first_date, exact, normalize_money_text
from erario.ingestion.plain_sql import EXPENSE_CTES
from erario.plans.plain_sql import (
    ENTRY_CTES,
    PAID,
    SILVER_COLUMNS,
    build_cleaning_ctes,
    build_payment_ctes,
)

RECORD_VERSIONS_SQL = (
    f"WITH {build_cleaning_ctes()} SELECT DISTINCT {SILVER_COLUMNS} FROM cleaned"
)

NEWEST_BATCH_TOTALS_SQL = f"""
WITH {build_cleaning_ctes()}
SELECT batch_year, orgao, file_name, {PAID}::DOUBLE AS total_gastos, count(*) AS qtd_pagamentos
FROM cleaned JOIN batches USING (file_name, batch_year)
WHERE next_file IS NULL AND pago > 0 GROUP BY ALL"""

DOWNLOAD_PROGRESS_SQL = f"""
WITH {EXPENSE_CTES}
SELECT run_at, ano, codigo, (stop_page - 1)::BIGINT AS pages_kept, records_kept,
    count(*) FILTER (pagina > stop_page AND state = 'good') AS pages_waiting,
    stop_reason = 'complete' AS is_complete
FROM expense_stops JOIN expense_judged USING (run_at, ano, codigo)
GROUP BY ALL"""

FETCH_HEALTH_SQL = r"""
SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, codigo, count(*) AS n_responses,
    count(*) FILTER (http_status IS NULL) AS n_no_response,
    count(*) FILTER (http_status >= 400) AS n_http_errors,
    count(*) FILTER (http_status < 400 AND regexp_full_match(coalesce(body_text, ''), '\s*'))
        AS n_blank,
    (n_no_response + n_http_errors + n_blank) / n_responses AS failure_rate
FROM expense_pages GROUP BY 1, 2"""

FEED_FACT_SQL = f"WITH {ENTRY_CTES}, {build_payment_ctes('entries')} SELECT * FROM fact"

UNUSABLE_RECORD_IDS_SQL = f"""
SELECT DISTINCT record_id FROM gastos_datados
WHERE orgao IS NULL OR {parse_day_first_date("datareferencia")} IS NULL
    OR {normalize_money_text("pago")} IS NULL"""

LATE_RECORD_IDS_SQL = f"""
WITH {ENTRY_CTES} SELECT record_id FROM entries WHERE published_at::DATE - data_referencia > 30"""

WEEKLY_TOTALS_SQL = f"""
WITH {ENTRY_CTES}
SELECT date_trunc('week', data_referencia)::DATE AS week_start, orgao_superior,
    count(*) FILTER (NOT is_late) AS n_on_time,
    coalesce({PAID} FILTER (NOT is_late), 0)::DOUBLE AS total_on_time,
    count(*) FILTER (is_late) AS n_late, coalesce({PAID} FILTER (is_late), 0)::DOUBLE AS total_late
FROM (SELECT *, published_at::DATE - data_referencia > 30 AS is_late FROM entries)
GROUP BY ALL"""

OVERPAYMENT_ALERTS_SQL = f"""
WITH {ENTRY_CTES},
running AS (
    SELECT orgao, ano, data_referencia, {PAID} OVER so_far AS paid,
        sum({exact("liquidado")}) OVER so_far AS liquidated
    FROM entries WHERE liquidado IS NOT NULL
    WINDOW so_far AS (PARTITION BY orgao, ano ORDER BY data_referencia))
SELECT orgao, ano, data_referencia AS alert_date, paid::DOUBLE AS pago_to_date,
    liquidated::DOUBLE AS liquidado_to_date
FROM running WHERE paid > liquidated
QUALIFY row_number() OVER (PARTITION BY orgao, ano ORDER BY data_referencia) = 1"""
