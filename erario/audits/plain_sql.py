"""DuckDB SQL reference implementations of the audit queries, used to check results in tests."""

from erario.functions.plain_sql import amount, exact, fold_name, normalize_name
from erario.ingestion.plain_sql import INGESTED_CTES, VALID_CODES_CTES
from erario.plans.plain_sql import (
    ENTRY_CTES,
    MODEL_CTES,
    PAID,
    build_cleaning_ctes,
    build_payment_ctes,
)

BATCH_CATALOG_SQL = r"""
WITH listed AS (
    SELECT file_name, count(*) AS n_rows,
        starts_with(file_name, 'gastos_') AND ends_with(file_name, '.csv') AS is_batch,
        try_strptime(regexp_extract(file_name, '^gastos_\d{4}_(\d{8}_\d{6})\.csv$', 1),
            '%Y%m%d_%H%M%S') AS saved_at
    FROM bronze_gastos GROUP BY file_name),
dated AS (
    SELECT *, CASE WHEN saved_at IS NOT NULL THEN file_name[8:11]::INT END AS batch_year
    FROM listed)
SELECT file_name, n_rows, is_batch, batch_year, saved_at,
    is_batch AND file_name = (SELECT max(file_name) FROM dated WHERE is_batch) AS is_latest,
    batch_year IS NOT NULL AND file_name = max(file_name) OVER (PARTITION BY batch_year)
        AS is_latest_of_year
FROM dated"""

EXACT_PROFILE_SQL = """
SELECT file_name, column_name, count(*) AS n_rows, count(*) - count(raw_text) AS n_null,
    max(length(raw_text)) AS max_length, count(DISTINCT raw_text) AS n_distinct
FROM bronze_gastos UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (
    ano, orgao, codigoorgao, orgaosuperior, codigoorgaosuperior, empenhado, liquidado, pago))
GROUP BY ALL"""

SPELLINGS_SQL = f"""
SELECT name AS orgao, count(DISTINCT spelling) AS n_spellings, count(*) AS n_rows
FROM (SELECT orgao AS spelling, {normalize_name("orgao")} AS name FROM bronze_gastos)
WHERE name IS NOT NULL GROUP BY name"""

MALFORMED_AMOUNTS_SQL = rf"""
SELECT column_name, raw_text, count(*) AS occurrences, {amount("raw_text")} AS lenient_value
FROM (
    SELECT unnest(['empenhado', 'liquidado', 'pago']) AS column_name,
        unnest([empenhado, liquidado, pago]) AS raw_text
    FROM bronze_gastos)
WHERE NOT regexp_full_match(raw_text, '-?\d{{1,3}}(\.\d{{3}})*,\d\d')
GROUP BY column_name, raw_text"""

INFLATED_AMOUNTS_SQL = rf"""
WITH {build_cleaning_ctes(carried="[empenhado, liquidado, pago] AS texts,")},
readings AS (
    SELECT * EXCLUDE (raw_text), min({exact("raw_text")}) AS as_meant
    FROM (
        SELECT * EXCLUDE (texts), unnest(['empenhado', 'liquidado', 'pago']) AS column_name,
            unnest(texts) AS raw_text, unnest([empenhado, liquidado, pago]) AS as_read
        FROM cleaned)
    WHERE regexp_full_match(raw_text, ' *-?\d+\.\d\d? *') GROUP BY ALL)
SELECT file_name, column_name, count(*) AS n_misread,
    sum({exact("as_read")})::DOUBLE AS total_as_read, sum(as_meant)::DOUBLE AS total_as_meant,
    sum({exact("as_read")} - as_meant)::DOUBLE AS overstated
FROM readings GROUP BY ALL"""

CLEANING_COUNTS_SQL = f"""
WITH {build_cleaning_ctes()}
SELECT file_name, count(*) AS rows_read, count(*) FILTER (NOT is_complete) AS null_removed,
    count(*) FILTER (is_complete AND copy_no > 1) AS repeats_removed,
    count(*) FILTER (is_complete AND copy_no = 1) AS rows_kept,
    count(*) FILTER (is_complete AND copy_no = 1 AND ano IS NULL) AS kept_without_year
FROM (SELECT *, row_number() OVER (PARTITION BY typed) AS copy_no FROM typed)
GROUP BY file_name"""

REJECTED_ROWS_SQL = f"""
SELECT * EXCLUDE (failure), failure[1] AS failed_column,
    CASE WHEN failure[2] <> '' THEN 'unreadable' ELSE 'missing' END AS reason
FROM (
    SELECT *,
        CASE WHEN coalesce(orgao, '') = '' THEN ['orgao', orgao]
             WHEN {amount("empenhado")} IS NULL THEN ['empenhado', empenhado]
             WHEN {amount("liquidado")} IS NULL THEN ['liquidado', liquidado]
             WHEN {amount("pago")} IS NULL THEN ['pago', pago] END AS failure
    FROM bronze_gastos WHERE starts_with(file_name, 'gastos_') AND ends_with(file_name, '.csv'))
WHERE failure IS NOT NULL"""

RECONCILIATION_SQL = f"""
WITH {build_cleaning_ctes()}, {build_payment_ctes("cleaned")},
layers AS (
    SELECT file_name,
        (SELECT coalesce({PAID}, 0) FROM typed WHERE file_name = b.file_name) AS raw,
        (SELECT coalesce({PAID}, 0) FROM typed WHERE file_name = b.file_name AND is_complete)
            AS complete,
        (SELECT coalesce({PAID}, 0) FROM cleaned WHERE file_name = b.file_name) AS silver,
        (SELECT coalesce({PAID}, 0) FROM cleaned WHERE file_name = b.file_name AND pago > 0)
            AS staged,
        (SELECT coalesce({PAID}, 0) FROM payments WHERE file_name = b.file_name) AS gold
    FROM batches AS b)
SELECT file_name, raw::DOUBLE AS bronze_total, (raw - complete)::DOUBLE AS lost_to_nulls,
    (complete - silver)::DOUBLE AS lost_to_repeats, (silver - staged)::DOUBLE AS non_positive,
    (gold - staged)::DOUBLE AS added_by_lookup, gold::DOUBLE AS fact_total
FROM layers"""

RESTATEMENTS_SQL = f"""
WITH {build_cleaning_ctes()},
totals AS (
    SELECT file_name, orgao, {PAID} AS total
    FROM cleaned WHERE batch_year IS NOT NULL GROUP BY ALL),
newer AS (
    SELECT file_name, orgao, total AS new_total FROM totals JOIN batches USING (file_name)
    WHERE previous_file IS NOT NULL),
older AS (
    SELECT next_file AS file_name, orgao, total AS old_total
    FROM totals JOIN batches USING (file_name) WHERE next_file IS NOT NULL)
SELECT file_name, orgao,
    CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed'
         ELSE 'restated' END AS change_kind,
    old_total::DOUBLE AS old_total, new_total::DOUBLE AS new_total
FROM newer FULL JOIN older USING (file_name, orgao)
WHERE old_total IS DISTINCT FROM new_total"""

RAW_DIFFERENCES_SQL = f"""
WITH {build_cleaning_ctes()},
older AS (
    SELECT bronze_gastos.* REPLACE (next_file AS file_name)
    FROM bronze_gastos JOIN batches USING (file_name)),
added AS (SELECT * FROM bronze_gastos EXCEPT ALL SELECT * FROM older),
removed AS (SELECT * FROM older EXCEPT ALL SELECT * FROM bronze_gastos)
SELECT *, rows_added + rows_removed = 0 AS is_unchanged
FROM (
    SELECT file_name, previous_file,
        (SELECT count(*) FROM added WHERE file_name = b.file_name) AS rows_added,
        (SELECT count(*) FROM removed WHERE file_name = b.file_name) AS rows_removed
    FROM batches AS b WHERE batch_year IS NOT NULL)"""

DOUBLE_COUNTING_SQL = f"""
WITH repeated AS (
    SELECT nome_variante, count(*) AS n_entries, count(DISTINCT nome_padrao) AS n_targets
    FROM de_para_orgaos WHERE nome_variante IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT nome_variante, n_entries, n_targets, count(pago) AS n_payments,
    coalesce({PAID}, 0)::DOUBLE * (n_entries - 1) AS overcounted
FROM repeated LEFT JOIN silver_gastos ON orgao = nome_variante AND pago > 0
GROUP BY nome_variante, n_entries, n_targets"""

LOOKUP_COVERAGE_SQL = f"""
SELECT orgao,
    CASE WHEN orgao IN (SELECT nome_variante FROM de_para_orgaos) THEN 'exact'
         WHEN {fold_name("orgao")} IN (SELECT {fold_name("nome_variante")} FROM de_para_orgaos)
             THEN 'folded'
         ELSE 'none' END AS match_kind,
    n_payments, total_pago
FROM (
    SELECT orgao, count(*) AS n_payments, {PAID}::DOUBLE AS total_pago
    FROM silver_gastos WHERE pago > 0 GROUP BY orgao)"""

ORPHANS_SQL = f"""
WITH {MODEL_CTES}
SELECT orgao, {normalize_name("orgao")} AS dim_orgao, count(*) AS fact_rows,
    sum(total_gastos) AS total_gastos
FROM fact ANTI JOIN dimension USING (orgao) GROUP BY orgao"""

UNREGISTERED_PARENTS_SQL = f"""
WITH {VALID_CODES_CTES},
newest AS (SELECT codigo FROM valid_codes WHERE run_at = (SELECT max(run_at) FROM valid_codes))
SELECT codigo_orgao_superior, ano, count(*) AS n_rows, count(DISTINCT codigo_orgao) AS n_agencies,
    {PAID}::DOUBLE AS total_pago
FROM silver_gastos ANTI JOIN newest ON codigo = codigo_orgao_superior GROUP BY ALL"""

STAGE_ORDER_VIOLATIONS_SQL = f"""
SELECT ano, orgao, codigo_orgao, 'liquidado_over_empenhado' AS rule_name,
    ({exact("liquidado")} - {exact("empenhado")})::DOUBLE AS excess
FROM silver_gastos WHERE liquidado > empenhado
UNION ALL
SELECT ano, orgao, codigo_orgao, 'pago_over_liquidado', {exact("pago")} - {exact("liquidado")}
FROM silver_gastos WHERE pago > liquidado
UNION ALL
SELECT ano, orgao, codigo_orgao, 'negative_amount', -least(empenhado, liquidado, pago)
FROM silver_gastos WHERE least(empenhado, liquidado, pago) < 0"""

DUPLICATE_PAYMENTS_SQL = f"""
WITH {ENTRY_CTES}
SELECT record_id, lag(record_id) OVER same AS previous_record_id, orgao, pago, data_referencia,
    (data_referencia - lag(data_referencia) OVER same)::INT AS days_apart
FROM entries
WINDOW same AS (PARTITION BY orgao, pago ORDER BY data_referencia, record_id)
QUALIFY days_apart <= 7"""

OUTLIERS_SQL = """
WITH centred AS (
    SELECT codigo_orgao, ano, pago, median(pago) OVER agency AS median_pago
    FROM silver_gastos WHERE pago > 0 AND codigo_orgao IS NOT NULL
    WINDOW agency AS (PARTITION BY codigo_orgao)
    QUALIFY count(*) OVER agency >= 10)
SELECT *,
    (pago - median_pago)
        / nullif(median(abs(pago - median_pago)) OVER (PARTITION BY codigo_orgao), 0) AS score
FROM centred QUALIFY score > 20"""

FIRST_DIGITS_SQL = """
WITH counts AS (
    SELECT orgao_superior, digit::INT AS digit,
        count(*) FILTER (starts_with(pago::VARCHAR, digit::VARCHAR)) AS observed,
        count(*) * log10(1 + 1 / digit) AS expected
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM silver_gastos)
    WHERE pago >= 10 AND orgao_superior IS NOT NULL GROUP BY orgao_superior, digit)
SELECT *,
    sum(pow(observed - expected, 2) / expected) OVER (PARTITION BY orgao_superior) AS chi_square
FROM counts"""

MONETARY_UNIT_SAMPLE_SQL = f"""
WITH laid_out AS (
    SELECT ano, orgao, pago,
        {PAID} OVER (PARTITION BY ano ORDER BY orgao, pago ROWS UNBOUNDED PRECEDING) * 400 AS reach
    FROM silver_gastos WHERE pago > 0 AND ano IS NOT NULL),
points AS (
    SELECT ano, hit_no::INT AS hit_no, total * (2 * hit_no - 1)::INT AS point
    FROM (
        SELECT ano, {PAID} AS total, unnest(range(1, 201)) AS hit_no
        FROM laid_out GROUP BY ano))
SELECT points.ano, hit_no, orgao, pago
FROM points ASOF JOIN laid_out ON points.ano = laid_out.ano AND point <= reach"""

PROVENANCE_SQL = f"""
WITH {INGESTED_CTES}, {build_cleaning_ctes("ingested", carried="response_id,")},
credited AS (SELECT * EXCLUDE (response_id), min(response_id) AS credit FROM cleaned GROUP BY ALL),
{build_payment_ctes("credited")}
SELECT file_name, orgao, orgao_superior, payments.ano, response_id, codigo, pagina, fetched_at,
    {PAID}::DOUBLE AS total_gastos, count(*) AS qtd_pagamentos
FROM payments JOIN expense_pages ON response_id = credit GROUP BY ALL"""
