"""DuckDB SQL reference implementations of the pipeline, used by tests to verify query results."""

from erario.functions.plain_sql import (
    amount,
    clean_name,
    parse_day_first_date,
    exact,
    fold_name,
    normalize_name,
    normalize_money_text,
)
from erario.ingestion.plain_sql import INGESTED_CTES
from erario.schemas import RAW_COLUMNS, RECORD_FIELDS

SILVER_COLUMNS = "ano, orgao, codigo_orgao, orgao_superior, codigo_orgao_superior, empenhado, liquidado, pago"
PAID = f"sum({exact('pago')})"


def build_cleaning_ctes(raw_table: str = "bronze_gastos", carried: str = "") -> str:
    """Build the ``batches``, ``typed`` and ``cleaned`` CTEs over a table of raw rows."""
    return rf"""
batches AS (
    SELECT *, lag(file_name) OVER of_year AS previous_file,
        lead(file_name) OVER of_year AS next_file
    FROM (
        SELECT DISTINCT file_name,
            TRY_CAST(regexp_extract(file_name, '^gastos_(\d{{4}})_', 1) AS INT) AS batch_year
        FROM {raw_table} WHERE starts_with(file_name, 'gastos_') AND ends_with(file_name, '.csv'))
    WINDOW of_year AS (PARTITION BY batch_year ORDER BY file_name)),
typed AS (
    SELECT *, orgao IS NOT NULL AND empenhado + liquidado + pago IS NOT NULL AS is_complete
    FROM (
        SELECT {carried} file_name, batch_year, TRY_CAST(ano AS INT) AS ano,
            {clean_name("nullif(orgao, '')")} AS orgao,
            nullif(codigoorgao, '') AS codigo_orgao,
            {clean_name("nullif(orgaosuperior, '')")} AS orgao_superior,
            nullif(codigoorgaosuperior, '') AS codigo_orgao_superior,
            {amount("empenhado")} AS empenhado,
            {amount("liquidado")} AS liquidado,
            {amount("pago")} AS pago
        FROM {raw_table} JOIN batches USING (file_name))),
cleaned AS (SELECT DISTINCT * FROM typed WHERE is_complete)"""


def build_payment_ctes(silver_table: str = "silver_gastos") -> str:
    """Build the ``payments`` and ``fact`` CTEs over a table of cleaned rows."""
    return f"""
payments AS (
    SELECT clean.* REPLACE (coalesce(nome_padrao, orgao) AS orgao)
    FROM {silver_table} AS clean LEFT JOIN de_para_orgaos ON orgao = nome_variante
    WHERE pago > 0),
fact AS (
    SELECT orgao, orgao_superior, ano, {PAID}::DOUBLE AS total_gastos, count(*) AS qtd_pagamentos,
        avg(pago) AS ticket_medio, min(pago) AS menor_pagamento, max(pago) AS maior_pagamento
    FROM payments GROUP BY ALL)"""


MODEL_CTES = f"""{build_payment_ctes()},
dimension AS (
    SELECT {normalize_name("orgao")} AS orgao, orgao_superior,
        count(DISTINCT ano) AS anos_com_dados, min(ano) AS primeiro_ano, max(ano) AS ultimo_ano,
        {PAID}::DOUBLE AS total_historico
    FROM payments GROUP BY 1, 2),
yearly AS (
    SELECT ano, orgao, {PAID}::DOUBLE AS total_gastos
    FROM payments WHERE ano IS NOT NULL GROUP BY ALL)"""

ENTRY_CTES = f"""
entries AS (
    SELECT *, year(data_referencia)::INT AS ano
    FROM (
        SELECT DISTINCT record_id, published_at, {clean_name("orgao")} AS orgao,
            {clean_name("orgaosuperior")} AS orgao_superior,
            {parse_day_first_date("datareferencia")} AS data_referencia,
            ({normalize_money_text("liquidado")})::DOUBLE AS liquidado,
            ({normalize_money_text("pago")})::DOUBLE AS pago
        FROM gastos_datados)
    WHERE orgao IS NOT NULL AND data_referencia IS NOT NULL AND pago > 0)"""

LATEST_CLEANED = f"SELECT {SILVER_COLUMNS} FROM cleaned WHERE file_name = (SELECT max(file_name) FROM batches)"

LATEST_BATCH_CLEANED_SQL = f"WITH {build_cleaning_ctes()} {LATEST_CLEANED}"

LATEST_DOWNLOAD_CLEANED_SQL = (
    f"WITH {INGESTED_CTES}, {build_cleaning_ctes('ingested')} {LATEST_CLEANED}"
)

LATEST_BATCH_FACT_SQL = f"""
WITH {build_cleaning_ctes()}, latest AS ({LATEST_CLEANED}),
de_para_orgaos AS (SELECT nullif(COLUMNS(*), '') FROM main.de_para_orgaos),
{build_payment_ctes("latest")}
SELECT * FROM fact"""

CONTROL_TOTALS_SQL = f"""
SELECT ano, orgao_superior, orgao, count(*) AS n_rows,
    sum({exact("empenhado")})::DOUBLE AS empenhado,
    sum({exact("liquidado")})::DOUBLE AS liquidado, {PAID}::DOUBLE AS pago
FROM silver_gastos GROUP BY 1, 2, 3"""

LOOKUP_COPIES_SQL = """
SELECT nullif(nome_variante, '') AS nome_variante, nullif(nome_padrao, '') AS nome_padrao,
    count(*) AS copies
FROM de_para_orgaos GROUP BY 1, 2"""

STAGED_PAYMENTS_SQL = (
    "SELECT orgao_superior, orgao, pago, ano FROM silver_gastos WHERE pago > 0"
)

NORMALIZED_PAYMENTS_SQL = (
    f"WITH {MODEL_CTES} SELECT orgao_superior, orgao, pago, ano FROM payments"
)

FACT_SQL = f"WITH {MODEL_CTES} SELECT * FROM fact"

DIMENSION_SQL = f"WITH {MODEL_CTES} SELECT * FROM dimension"

MODEL_SUMMARY_SQL = f"""
WITH {MODEL_CTES}
SELECT model_name, stored_as, n_rows, coalesce(total, 0)::DOUBLE AS total
FROM (
    SELECT 'stg_gastos', 'view', count(*), {PAID} FROM silver_gastos WHERE pago > 0
    UNION ALL SELECT 'int_gastos_normalizado', 'view', count(*), {PAID} FROM payments
    UNION ALL SELECT 'fato_gastos_por_orgao_ano', 'table', count(*), sum({exact("total_gastos")})
        FROM fact
    UNION ALL SELECT 'dim_orgaos', 'table', count(*), sum({exact("total_historico")}) FROM dimension
) AS models(model_name, stored_as, n_rows, total)"""

CHECK_OUTCOMES_SQL = f"""
WITH {MODEL_CTES}, staged AS (SELECT * FROM silver_gastos WHERE pago > 0)
SELECT model_name, check_name, column_name,
    CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'missing_column' END
        AS status,
    failures
FROM (
    SELECT 'stg_gastos', 'not_null', 'orgao', count(*) - count(orgao) FROM staged
    UNION ALL SELECT 'stg_gastos', 'not_null', 'pago', count(*) - count(pago) FROM staged
    UNION ALL SELECT 'stg_gastos', 'not_null', 'ano', count(*) - count(ano) FROM staged
    UNION ALL SELECT 'int_gastos_normalizado', 'not_null', 'orgao', count(*) - count(orgao)
        FROM payments
    UNION ALL SELECT 'fato_gastos_por_orgao_ano', 'not_null', 'orgao', count(*) - count(orgao)
        FROM fact
    UNION ALL SELECT 'fato_gastos_por_orgao_ano', 'not_null', 'ano', count(*) - count(ano) FROM fact
    UNION ALL SELECT 'fato_gastos_por_orgao_ano', 'not_null', 'liquidado', NULL
    UNION ALL SELECT 'fato_gastos_por_orgao_ano', 'positive', 'total_gastos', count(*)
        FROM fact WHERE total_gastos <= 0
) AS checks(model_name, check_name, column_name, failures)"""

DATED_PAYMENTS_SQL = f"""
SELECT *, year(data_referencia)::INT AS ano_referencia
FROM (
    SELECT DISTINCT record_id, {clean_name("orgaosuperior")} AS orgao_superior,
        {clean_name("orgao")} AS orgao,
        TRY_CAST({normalize_money_text("pago")} AS DECIMAL(15, 2)) AS valor_pago,
        {parse_day_first_date("datareferencia")} AS data_referencia
    FROM gastos_datados
    WHERE {normalize_money_text("empenhado")} IS NOT NULL AND {normalize_money_text("liquidado")} IS NOT NULL)
WHERE COLUMNS(*) IS NOT NULL"""

CONFORMED_TOTALS_SQL = f"""
WITH targets AS (
    SELECT {fold_name("nome_variante")} AS variant, min({fold_name("nome_padrao")}) AS target
    FROM de_para_orgaos WHERE nome_variante IS NOT NULL AND nome_padrao IS NOT NULL GROUP BY 1),
totals AS (
    SELECT coalesce(target, {fold_name("orgao")}) AS orgao, ano, {PAID}::DOUBLE AS total_gastos,
        count(*) AS qtd_pagamentos
    FROM silver_gastos LEFT JOIN targets ON variant = {fold_name("orgao")}
    WHERE pago > 0 GROUP BY 1, 2)
SELECT *, sum(total_gastos) OVER (PARTITION BY orgao) AS total_historico FROM totals"""

UPSERTED_SILVER_SQL = f"""
WITH {build_cleaning_ctes()},
loaded AS (
    SELECT {SILVER_COLUMNS} FROM cleaned
    WHERE ano = batch_year AND file_name IN (SELECT file_name FROM batches WHERE next_file IS NULL))
SELECT * FROM loaded
UNION ALL SELECT {SILVER_COLUMNS} FROM silver_gastos ANTI JOIN loaded USING (ano)"""

MERGED_FACT_SQL = f"""
WITH {build_cleaning_ctes()}, {build_payment_ctes("cleaned")},
states AS (
    SELECT file_name, orgao, orgao_superior, ano, {PAID} AS total, count(*) AS n
    FROM payments WHERE ano = batch_year GROUP BY ALL),
changes AS (
    SELECT * FROM states
    EXCEPT SELECT states.* REPLACE (next_file AS file_name)
    FROM states JOIN batches USING (file_name))
SELECT orgao, orgao_superior, ano, total::DOUBLE AS total_gastos, n AS qtd_pagamentos,
    (SELECT max(file_name) FROM changes
     WHERE changes.orgao = states.orgao AND changes.ano = states.ano
         AND changes.orgao_superior IS NOT DISTINCT FROM states.orgao_superior) AS changed_in
FROM states JOIN batches USING (file_name) WHERE next_file IS NULL"""


def _build_column_profile_sql(
    relation_name: str, materialization: str, query: str
) -> str:
    return f"""
SELECT '{relation_name}' AS relation_name, column_name, '{materialization}' AS stored_as,
    replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
    (SELECT count(*) FROM ({query})) AS n_rows,
    (SELECT count(*) FROM ({query})) - n_filled AS n_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({query}))
      ON COLUMNS(*) INTO NAME column_name VALUE n_filled)
JOIN (DESCRIBE {query}) USING (column_name)"""


# Descriptions are free text, so this query covers only the other data dictionary columns.
COLUMN_PROFILES_SQL = " UNION ALL ".join(
    [
        _build_column_profile_sql("gastos", "table", "FROM silver_gastos"),
        _build_column_profile_sql("de_para_orgaos", "table", "FROM de_para_orgaos"),
        _build_column_profile_sql("stg_gastos", "view", STAGED_PAYMENTS_SQL),
        _build_column_profile_sql(
            "int_gastos_normalizado", "view", NORMALIZED_PAYMENTS_SQL
        ),
        _build_column_profile_sql("fato_gastos_por_orgao_ano", "table", FACT_SQL),
        _build_column_profile_sql("dim_orgaos", "table", DIMENSION_SQL),
    ]
)

FURTHER_FIELDS_SQL = f"""
WITH {INGESTED_CTES},
wide AS (
    SELECT *, list_sort([
        {{'field_name': field.key, 'field_value': field.value ->> '$'}}
        FOR field IN map_entries(record::MAP(VARCHAR, JSON))
        IF field.key NOT IN {RECORD_FIELDS} AND (field.value ->> '$') <> '']) AS further
    FROM ingested),
{build_cleaning_ctes("wide", carried="further,")}
SELECT file_name, {SILVER_COLUMNS}, field.*
FROM (SELECT *, unnest(list_resize(further, greatest(len(further), 1))) AS field FROM cleaned)"""

ROW_VERSIONS_SQL = f"""
WITH {build_cleaning_ctes()},
held AS (
    SELECT batch_year, struct_pack({", ".join(RAW_COLUMNS)}) AS raw, count(*) AS copies,
        file_name, previous_file, next_file
    FROM bronze_gastos JOIN batches USING (file_name) WHERE batch_year IS NOT NULL GROUP BY ALL),
marked AS (
    SELECT *, coalesce(lag(file_name) OVER same_row <> previous_file, true) AS begins
    FROM held WINDOW same_row AS (PARTITION BY batch_year, raw, copies ORDER BY file_name))
SELECT batch_year, raw.*, copies, first_file, last_file, is_current
FROM (
    SELECT batch_year, raw, copies, min(file_name) AS first_file, max(file_name) AS last_file,
        bool_or(next_file IS NULL) AS is_current
    FROM (
        SELECT *,
            count_if(begins) OVER (PARTITION BY batch_year, raw, copies ORDER BY file_name) AS n
        FROM marked)
    GROUP BY batch_year, raw, copies, n)"""
