"""DuckDB SQL reference implementations that the tests compare the ingestion queries against."""

from erario.schemas import RECORD_FIELDS


def _page_ctes(name: str, table: str, keys: str) -> str:
    """Build the ``<name>_judged``, ``<name>_stops`` and ``<name>_kept`` CTEs over API responses."""
    return rf"""
{name}_judged AS (
    SELECT *,
        CASE WHEN http_status IS NULL THEN 'no_response'
             WHEN http_status >= 400 THEN 'http_error'
             WHEN body_text IS NULL OR regexp_full_match(body_text, '\s*') THEN 'blank_body'
             WHEN len(records) = 0 THEN 'complete'
             WHEN list_bool_and([coalesce(json_type(r) = 'OBJECT', false) FOR r IN records])
                 THEN 'good'
             ELSE 'malformed' END AS state
    FROM (
        SELECT *, CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS records
        FROM (SELECT *, TRY_CAST(body_text AS JSON) AS body FROM {table})
        QUALIFY response_id = max(response_id) OVER (PARTITION BY {keys}, pagina))),
{name}_kept AS (
    SELECT * FROM {name}_judged WHERE state = 'good'
    QUALIFY pagina = row_number() OVER (PARTITION BY {keys} ORDER BY pagina)),
{name}_stops AS (
    SELECT {keys}, pagina::INT AS stop_page, coalesce(state, 'missing') AS stop_reason,
        records_kept
    FROM (
        SELECT {keys}, count(pagina) + 1 AS pagina,
            coalesce(sum(len(records)), 0)::BIGINT AS records_kept
        FROM (SELECT DISTINCT {keys} FROM {table}) LEFT JOIN {name}_kept USING ({keys})
        GROUP BY {keys})
    LEFT JOIN {name}_judged USING ({keys}, pagina))"""


EXPENSE_CTES = _page_ctes("expense", "expense_pages", "run_at, ano, codigo")

VALID_CODES_CTES = f"""{_page_ctes("registry", "registry_pages", "run_at")},
valid_codes AS (
    SELECT run_at, entry ->> 'codigo' AS codigo, count(*) AS listings, min(pagina) AS first_page
    FROM (SELECT run_at, pagina, unnest(records) AS entry FROM registry_kept)
    WHERE run_at IN (SELECT run_at FROM registry_stops WHERE stop_reason = 'complete')
        AND (entry ->> 'codigo') IS NOT NULL
        AND NOT contains(upper(entry ->> 'descricao'), 'INVALIDO')
    GROUP BY ALL)"""

BRONZE_COLUMNS = ", ".join(
    f"nullif(record ->> '{field}', '') AS {field.lower()}" for field in RECORD_FIELDS
)

INGESTED_CTES = f"""{VALID_CODES_CTES}, {EXPENSE_CTES},
ingested AS (
    SELECT 'gastos_' || asked_year || strftime(run_at, '_%Y%m%d_%H%M%S.csv') AS file_name,
        {BRONZE_COLUMNS}, response_id, record
    FROM (
        SELECT run_at, ano AS asked_year, response_id, unnest(records) AS record
        FROM expense_kept JOIN valid_codes USING (run_at, codigo)))"""

INGESTED_RECORDS_SQL = (
    f"WITH {INGESTED_CTES} SELECT * EXCLUDE (response_id, record) FROM ingested"
)

ASSEMBLED_RECORDS_SQL = f"""
WITH {VALID_CODES_CTES}, {EXPENSE_CTES},
usable AS (
    SELECT *, stop_reason = 'complete' AS is_complete
    FROM expense_stops JOIN valid_codes USING (run_at, codigo)),
chosen AS (
    SELECT ano, codigo, bool_or(is_complete) AS is_complete,
        coalesce(max(run_at) FILTER (is_complete), max_by(run_at, (records_kept, run_at))) AS run_at
    FROM usable GROUP BY ano, codigo)
SELECT batch_year, codigo, run_at, is_complete, {BRONZE_COLUMNS}
FROM (
    SELECT ano AS batch_year, codigo, run_at, is_complete, unnest(records) AS record
    FROM expense_kept JOIN chosen USING (run_at, ano, codigo))"""

VALID_CODES_SQL = f"WITH {VALID_CODES_CTES} SELECT * FROM valid_codes"

CHAIN_STOPS_SQL = f"""
WITH {EXPENSE_CTES}
SELECT run_at, ano, codigo, stop_page, stop_reason, records_kept,
    count(*) FILTER (pagina > stop_page) AS pages_ignored
FROM expense_stops JOIN expense_judged USING (run_at, ano, codigo)
GROUP BY ALL"""

PAGE_COUNTS_SQL = f"""
WITH {EXPENSE_CTES}
SELECT run_at, ano, codigo, pagina, n_records,
    (sum(n_records) OVER (PARTITION BY run_at, ano, codigo ORDER BY pagina))::BIGINT
        AS agency_running,
    (sum(n_records) OVER (PARTITION BY run_at, ano ORDER BY codigo, pagina))::BIGINT AS run_running
FROM (SELECT *, len(records) AS n_records FROM expense_kept)"""

REFETCH_RANGES_SQL = f"""
WITH {EXPENSE_CTES},
ends AS (
    SELECT run_at, ano, codigo, min(pagina) FILTER (state = 'complete') AS end_page,
        coalesce(max(pagina) FILTER (state = 'good'), 0) AS last_good
    FROM expense_judged GROUP BY ALL),
lacking AS (
    SELECT run_at, ano, codigo, unnest(range(1, coalesce(end_page, last_good))) AS pagina FROM ends
    EXCEPT SELECT run_at, ano, codigo, pagina FROM expense_judged WHERE state = 'good')
SELECT run_at, ano, codigo, min(pagina)::INT AS from_page, max(pagina)::INT AS to_page
FROM (
    SELECT *, pagina - row_number() OVER (PARTITION BY run_at, ano, codigo ORDER BY pagina) AS run
    FROM lacking)
GROUP BY run_at, ano, codigo, run
UNION ALL
SELECT run_at, ano, codigo, last_good + 1, NULL FROM ends WHERE end_page IS NULL"""

DOWNLOAD_COVERAGE_SQL = f"""
WITH {VALID_CODES_CTES}, {EXPENSE_CTES},
asked AS (
    SELECT *, listings IS NOT NULL AS is_valid
    FROM expense_stops LEFT JOIN valid_codes USING (run_at, codigo))
SELECT run_at, ano,
    count(*) FILTER (is_valid AND stop_reason = 'complete') AS codes_complete,
    count(*) FILTER (is_valid AND stop_reason <> 'complete') AS codes_cut_short,
    count(*) FILTER (NOT is_valid) AS codes_not_valid,
    coalesce(sum(records_kept) FILTER (is_valid), 0)::BIGINT AS records_kept,
    coalesce(sum(records_kept) FILTER (NOT is_valid), 0)::BIGINT AS records_left_out,
    (SELECT count(*) FROM valid_codes WHERE run_at = asked.run_at) - count(*) FILTER (is_valid)
        AS codes_never_asked
FROM asked GROUP BY run_at, ano"""

FIELD_COUNTS_SQL = f"""
WITH {EXPENSE_CTES},
all_records AS (
    SELECT *, count(*) OVER (PARTITION BY run_at, ano) AS n_records
    FROM (SELECT run_at, ano, unnest(records) AS record FROM expense_kept))
SELECT run_at, ano, field.key AS field_name, count(*) AS n_present,
    count(*) FILTER (json_type(field.value) <> 'NULL') AS n_filled, n_records
FROM (SELECT *, unnest(map_entries(record::MAP(VARCHAR, JSON))) AS field FROM all_records)
GROUP BY ALL"""

ARCHIVED_ROWS_SQL = """
WITH split AS (
    SELECT file_name, line_no,
        [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
         FOR f IN regexp_extract_all(
             ',' || if(line_no = 1, lower(ltrim(line_text, chr(65279))), line_text),
             ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM bronze_csv_lines WHERE line_text <> '')
SELECT file_name,
    line.fields[list_position(header.fields, 'ano')] AS ano,
    line.fields[list_position(header.fields, 'orgao')] AS orgao,
    line.fields[list_position(header.fields, 'codigoorgao')] AS codigoorgao,
    line.fields[list_position(header.fields, 'orgaosuperior')] AS orgaosuperior,
    line.fields[list_position(header.fields, 'codigoorgaosuperior')] AS codigoorgaosuperior,
    line.fields[list_position(header.fields, 'empenhado')] AS empenhado,
    line.fields[list_position(header.fields, 'liquidado')] AS liquidado,
    line.fields[list_position(header.fields, 'pago')] AS pago
FROM split AS line JOIN split AS header USING (file_name)
WHERE header.line_no = 1 AND line.line_no > 1"""
