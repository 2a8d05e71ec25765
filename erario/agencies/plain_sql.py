"""DuckDB SQL reference implementations of the agency queries, used to check results in tests."""

from erario.functions.plain_sql import fold_name
from erario.plans.plain_sql import PAID


def _connected_components_ctes(node_expr: str, link_expr: str) -> str:
    """Build CTEs defining ``grouped``, which maps each node to the lowest node in its component."""
    return f"""
pairs AS (
    SELECT DISTINCT {node_expr} AS code, {link_expr} AS via FROM silver_gastos WHERE {node_expr} IS NOT NULL),
links AS (SELECT DISTINCT a.code, b.code AS other FROM pairs AS a JOIN pairs AS b USING (via)),
reach(code, other) AS (
    SELECT code, code FROM pairs
    UNION
    SELECT reach.code, links.other FROM reach JOIN links ON links.code = reach.other),
grouped AS (
    SELECT *, count(*) OVER (PARTITION BY least_code) AS n_members
    FROM (SELECT code, min(other) AS least_code FROM reach GROUP BY code))"""


AGENCY_VERSIONS_SQL = """
WITH prevailing AS (
    SELECT codigo_orgao, ano, orgao, orgao_superior FROM silver_gastos
    WHERE codigo_orgao IS NOT NULL AND ano IS NOT NULL AND orgao_superior IS NOT NULL
    GROUP BY codigo_orgao, ano, orgao, orgao_superior
    QUALIFY row_number() OVER (
        PARTITION BY codigo_orgao, ano ORDER BY count(*) DESC, orgao, orgao_superior) = 1),
periods AS (
    SELECT codigo_orgao, orgao, orgao_superior, min(ano) AS valid_from, max(ano) AS valid_to
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY codigo_orgao ORDER BY ano)
            - row_number() OVER (PARTITION BY codigo_orgao, orgao, orgao_superior ORDER BY ano)
                AS island
        FROM prevailing)
    GROUP BY codigo_orgao, orgao, orgao_superior, island)
SELECT codigo_orgao, (row_number() OVER history)::INT AS version_no, orgao, orgao_superior,
    valid_from, valid_to, lead(valid_from) OVER history IS NULL AS is_current
FROM periods WINDOW history AS (PARTITION BY codigo_orgao ORDER BY valid_from)"""

IMPUTED_PARENTS_SQL = """
WITH lacking AS (
    SELECT *, row_number() OVER () AS row_no FROM silver_gastos WHERE orgao_superior IS NULL),
donors AS (
    SELECT codigo_orgao, ano AS donor_ano, orgao_superior AS parent, count(*) AS n
    FROM silver_gastos WHERE ano IS NOT NULL AND orgao_superior IS NOT NULL GROUP BY ALL)
SELECT ano, orgao, codigo_orgao, pago, parent AS orgao_superior, donor_ano
FROM lacking LEFT JOIN donors USING (codigo_orgao)
QUALIFY row_number() OVER (
    PARTITION BY row_no
    ORDER BY coalesce(abs(donor_ano - ano), -donor_ano), donor_ano, n DESC, parent) = 1"""

AGENCY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_connected_components_ctes("codigo_orgao", "nullif(orgao, '')")},
totals AS (
    SELECT least_code, coalesce({PAID} FILTER (pago > 0), 0)::DOUBLE AS cluster_total
    FROM silver_gastos JOIN grouped ON code = codigo_orgao GROUP BY least_code)
SELECT code AS codigo_orgao, least_code AS cluster_code, n_members AS n_codes, cluster_total
FROM grouped JOIN totals USING (least_code)"""

PARENT_GROUPS_SQL = f"""
WITH RECURSIVE {_connected_components_ctes("codigo_orgao_superior", "codigo_orgao")}
SELECT least_code AS group_code, ano, n_members AS n_parents, {PAID}::DOUBLE AS total_gastos
FROM silver_gastos JOIN grouped ON code = codigo_orgao_superior
WHERE ano IS NOT NULL AND pago > 0 GROUP BY ALL"""

RESOLVED_NAMES_SQL = """
WITH RECURSIVE targets AS (
    SELECT nome_variante AS variant, min(nome_padrao) AS target FROM de_para_orgaos
    WHERE nome_variante IS NOT NULL AND nome_padrao IS NOT NULL GROUP BY ALL),
walks(origin, visited, target, is_circular) AS (
    SELECT variant, [variant], target, false FROM targets
    UNION ALL
    SELECT origin, list_append(visited, variant), targets.target, list_contains(visited, variant)
    FROM walks JOIN targets ON variant = upper(walks.target)
    WHERE variant <> visited[-1] AND NOT is_circular)
SELECT origin AS nome_variante, CASE WHEN NOT is_circular THEN target END AS nome_final,
    CASE WHEN NOT is_circular THEN len(visited)::INT END AS hops, is_circular
FROM walks QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY origin)"""

COMPLETE_LOOKUP_SQL = f"""
WITH finals AS ({RESOLVED_NAMES_SQL}),
named AS (SELECT * FROM silver_gastos WHERE orgao <> ''),
pairs AS (
    SELECT orgao, codigo_orgao AS code, count(*) AS n
    FROM named WHERE code IS NOT NULL GROUP BY ALL),
codes AS (SELECT orgao, first(code ORDER BY n DESC, code) AS code FROM pairs GROUP BY orgao),
leaders AS (SELECT code, first(orgao ORDER BY n DESC, orgao) AS leader FROM pairs GROUP BY code),
spellings AS (
    SELECT orgao, count(*) FILTER (pago > 0) AS n_payments,
        coalesce({PAID} FILTER (pago > 0), 0) AS paid
    FROM named GROUP BY orgao),
mapped AS (
    SELECT orgao AS nome_variante,
        upper(coalesce(own.nome_final, led.nome_final, leader, orgao)) AS nome_padrao,
        CASE WHEN own.nome_final IS NOT NULL THEN 'lookup' WHEN leader IS NOT NULL THEN 'code'
             ELSE 'self' END AS origin,
        n_payments, paid
    FROM spellings LEFT JOIN codes USING (orgao) LEFT JOIN leaders USING (code)
    LEFT JOIN finals AS own ON own.nome_variante = orgao
    LEFT JOIN finals AS led ON led.nome_variante = leader)
SELECT * EXCLUDE (paid), paid::DOUBLE AS total_pago,
    (sum(paid) OVER (PARTITION BY nome_padrao))::DOUBLE AS agency_total
FROM mapped"""

# DuckDB measures edit distance in bytes, so the alias suggestion SQL returns only the two inputs.

UNMAPPED_NAMES_SQL = f"""
SELECT DISTINCT orgao, {fold_name("orgao")} AS folded
FROM silver_gastos ANTI JOIN de_para_orgaos ON orgao = nome_variante WHERE folded <> ''
"""

CANONICAL_NAMES_SQL = f"""
SELECT DISTINCT nome_padrao, {fold_name("nome_padrao")} AS folded
FROM de_para_orgaos WHERE folded <> ''
"""
