"""Reference implementations of the reports in DuckDB SQL, used by tests to verify the queries."""

from erario.functions.plain_sql import exact
from erario.plans.plain_sql import ENTRY_CTES, MODEL_CTES, PAID

CHANGE_CTES = f"""{MODEL_CTES},
changes AS (
    SELECT *, lag(ano) OVER history AS previous_ano,
        round_even((total_gastos / lag(total_gastos) OVER history - 1) * 100 * 100, 0) / 100
            AS variacao_pct
    FROM yearly WINDOW history AS (PARTITION BY orgao ORDER BY ano))"""

RANKING_CTES = f"""{MODEL_CTES},
ranking AS (
    SELECT ano,
        (row_number() OVER (PARTITION BY ano ORDER BY total_gastos DESC, orgao))::INT AS rnk,
        orgao, total_gastos
    FROM yearly)"""

HEADLINE_FIGURES_SQL = rf"""
WITH {MODEL_CTES},
figures AS (
    SELECT coalesce({PAID}, 0) AS total, count(DISTINCT orgao) AS orgaos,
        count(DISTINCT ano) AS anos_com_dados
    FROM payments)
SELECT total::DOUBLE AS total_gasto,
    format('R$ {{:,}}', floor(total)::BIGINT) || right(total::VARCHAR, 3) AS total_gasto_texto,
    orgaos, anos_com_dados
FROM figures"""

LATEST_TOP_TEN_SQL = f"""
WITH {RANKING_CTES}
SELECT rnk, ano, orgao, total_gastos, (row_number() OVER (ORDER BY rnk DESC))::INT AS chart_order
FROM ranking WHERE rnk <= 10 AND ano = (SELECT max(ano) FROM yearly)"""

DEFAULT_TREND_SQL = f"""
WITH {CHANGE_CTES}
SELECT ano, orgao, total_gastos, variacao_pct FROM changes
WHERE orgao IN (SELECT DISTINCT orgao FROM payments ORDER BY orgao LIMIT 5)"""

FILTER_OPTIONS_SQL = f"""
WITH {MODEL_CTES},
options AS (
    SELECT 'ano' AS list_name, row_number() OVER (ORDER BY ano DESC) AS rnk,
        ano::VARCHAR AS option_value
    FROM (SELECT DISTINCT ano FROM yearly)
    UNION ALL
    SELECT 'orgao', row_number() OVER (ORDER BY orgao), orgao
    FROM (SELECT DISTINCT orgao FROM payments))
SELECT *, rnk <= CASE list_name WHEN 'ano' THEN 1 ELSE 5 END AS is_default FROM options"""

YEARLY_TOP_THIRTY_SQL = f"WITH {RANKING_CTES} SELECT * FROM ranking WHERE rnk <= 30"

CANONICAL_TOTALS_SQL = f"""
WITH {MODEL_CTES} SELECT * FROM yearly WHERE orgao IN (SELECT nome_padrao FROM de_para_orgaos)"""

YEAR_OVER_YEAR_SQL = f"WITH {CHANGE_CTES} SELECT * FROM changes"

MISSING_YEARS_SQL = f"""
WITH {CHANGE_CTES}
SELECT later.orgao, earlier.ano + 1 AS gap_from, later.ano - 1 AS gap_to,
    earlier.total_gastos AS total_before, later.total_gastos AS total_after
FROM changes AS later
JOIN yearly AS earlier ON earlier.orgao = later.orgao AND earlier.ano = later.previous_ano
WHERE later.ano > earlier.ano + 1"""

GROWTH_BY_SOURCE_SQL = f"""
WITH {MODEL_CTES},
cells AS (
    SELECT orgao_superior, orgao, ano, {PAID} AS total FROM payments
    WHERE ano IS NOT NULL AND orgao_superior IS NOT NULL GROUP BY ALL),
paired AS (
    SELECT * FROM cells
    FULL JOIN (SELECT orgao_superior, orgao, ano + 1 AS ano, total AS earlier FROM cells)
        USING (orgao_superior, orgao, ano))
SELECT orgao_superior, ano, (sum(total) - sum(earlier))::DOUBLE AS total_change,
    coalesce(sum(total - earlier), 0)::DOUBLE AS from_continuing,
    coalesce(sum(total) FILTER (earlier IS NULL), 0)::DOUBLE AS from_new,
    coalesce(-sum(earlier) FILTER (total IS NULL), 0)::DOUBLE AS from_departed
FROM paired GROUP BY ALL HAVING count(total) > 0 AND count(earlier) > 0"""

MONTHS_TO_DATE_SQL = f"""
WITH {ENTRY_CTES}
SELECT orgao, ano, mes::INT AS mes,
    coalesce({PAID} FILTER (month(data_referencia) = mes), 0)::DOUBLE AS total_pago,
    coalesce({PAID} FILTER (month(data_referencia) <= mes), 0)::DOUBLE AS year_to_date,
    total_pago / sum(pago) AS share_of_year
FROM (SELECT *, unnest(range(1, 13)) AS mes FROM entries) GROUP BY orgao, ano, mes"""

PUBLICATION_LAG_SQL = f"""
WITH {ENTRY_CTES}
SELECT date_trunc('month', data_referencia)::DATE AS month_start, orgao_superior,
    count(*) AS n_entries, {PAID}::DOUBLE AS total_pago,
    coalesce(sum(pago) FILTER (days <= 1), 0) / total_pago AS share_by_day_1,
    coalesce(sum(pago) FILTER (days <= 7), 0) / total_pago AS share_by_day_7,
    coalesce(sum(pago) FILTER (days <= 30), 0) / total_pago AS share_by_day_30,
    coalesce(sum(pago) FILTER (days <= 90), 0) / total_pago AS share_by_day_90,
    max(days)::INT AS longest_lag_days
FROM (SELECT *, published_at::DATE - data_referencia AS days FROM entries)
GROUP BY 1, 2"""

RANKED_DIMENSION_SQL = f"""
WITH {MODEL_CTES}
SELECT row_number() OVER by_total AS rnk, orgao, orgao_superior, total_historico,
    sum(total_historico) OVER by_total / sum(total_historico) OVER () AS running_share
FROM dimension
WINDOW by_total AS (ORDER BY total_historico DESC, orgao, orgao_superior NULLS LAST)"""

RANK_MOVES_SQL = f"""
WITH {MODEL_CTES},
ranked AS (SELECT *, rank() OVER (PARTITION BY ano ORDER BY total_gastos DESC) AS rnk FROM yearly)
SELECT *, previous_rnk - rnk AS places_gained
FROM ranked
LEFT JOIN (SELECT ano + 1 AS ano, orgao, rnk AS previous_rnk FROM ranked) USING (ano, orgao)"""

CONCENTRATION_SQL = f"""
WITH {MODEL_CTES},
shares AS (
    SELECT ano, total_gastos, sum({exact("total_gastos")}) OVER (PARTITION BY ano) AS year_total,
        sum({exact("total_gastos")}) OVER (PARTITION BY ano ORDER BY total_gastos DESC, orgao)
            AS running
    FROM yearly),
pairs AS (
    SELECT ano, sum(abs(a.total_gastos - b.total_gastos)) AS differences
    FROM yearly AS a JOIN yearly AS b USING (ano) GROUP BY ano)
SELECT ano, count(*) AS n_agencies, sum(pow(total_gastos / year_total, 2)) AS hhi,
    max(differences / year_total) / (2 * count(*)) AS gini,
    count(*) FILTER (running * 5 < year_total * 4) + 1 AS agencies_for_80
FROM shares JOIN pairs USING (ano) GROUP BY ano"""

BUDGET_EXECUTION_SQL = f"""
WITH sums AS (
    SELECT ano, orgao_superior, orgao, sum({exact("empenhado")}) AS committed,
        sum({exact("liquidado")}) AS liquidated, {PAID} AS paid
    FROM silver_gastos GROUP BY ALL)
SELECT ano, orgao_superior, orgao, committed::DOUBLE AS empenhado, liquidated::DOUBLE AS liquidado,
    paid::DOUBLE AS pago, (committed - liquidated)::DOUBLE AS to_liquidate,
    (liquidated - paid)::DOUBLE AS to_pay, liquidado / nullif(empenhado, 0) AS liquidation_rate,
    pago / nullif(liquidado, 0) AS payment_rate
FROM sums"""

DRILL_DOWN_SQL = f"""
WITH {MODEL_CTES},
levels AS (
    SELECT (3 - bit_count(grouping(ano, orgao_superior, orgao)))::INT AS depth_no, ano,
        orgao_superior, orgao, {PAID}::DOUBLE AS total_gastos, count(*) AS qtd_pagamentos
    FROM payments GROUP BY ROLLUP (ano, orgao_superior, orgao) HAVING count(*) > 0)
SELECT *,
    total_gastos / sum(total_gastos) OVER (
        PARTITION BY depth_no, CASE WHEN depth_no > 1 THEN ano END,
            CASE WHEN depth_no > 2 THEN orgao_superior END) AS share_of_above
FROM levels"""

# Exact baselines for checking the accuracy of the approximate queries.

EXACT_AGENCY_COUNTS_SQL = f"""
WITH {MODEL_CTES}
SELECT 2 - bit_count(grouping(ano, orgao_superior)) AS depth_no, ano, orgao_superior,
    count(*) AS qtd_pagamentos, count(DISTINCT orgao) AS orgaos
FROM payments GROUP BY ROLLUP (ano, orgao_superior)"""

SORTED_PAYMENTS_SQL = """
SELECT ano, orgao_superior, list(pago ORDER BY pago) AS payments
FROM silver_gastos WHERE pago > 0 GROUP BY ALL"""

ROWS_PER_AGENCY_SQL = """
SELECT codigoorgaosuperior, codigoorgao, count(*) AS n_rows,
    sum(count(*)) OVER (PARTITION BY codigoorgaosuperior) AS parent_rows
FROM bronze_gastos WHERE codigoorgaosuperior IS NOT NULL AND codigoorgao IS NOT NULL
GROUP BY 1, 2"""

OPENING_VIEW_SQL = f"""
SELECT panel, ano, orgao, rnk, figure, variacao_pct
FROM (
    SELECT unnest(['total_gasto', 'orgaos', 'anos_com_dados']) AS panel,
        unnest([total_gasto, orgaos, anos_com_dados]) AS figure
    FROM ({HEADLINE_FIGURES_SQL})
    UNION ALL BY NAME
    SELECT 'ranking' AS panel, total_gastos AS figure, * FROM ({LATEST_TOP_TEN_SQL})
    UNION ALL BY NAME
    SELECT 'trend' AS panel, total_gastos AS figure, * FROM ({DEFAULT_TREND_SQL})
    UNION ALL BY NAME
    SELECT 'year_option' AS panel, TRY_CAST(option_value AS INT) AS ano, rnk
    FROM ({FILTER_OPTIONS_SQL}) WHERE list_name = 'ano'
    UNION ALL BY NAME
    SELECT 'agency_option' AS panel, option_value AS orgao, rnk
    FROM ({FILTER_OPTIONS_SQL}) WHERE list_name = 'orgao')"""
