"""DuckDB reference queries for the parts of the models expressible in SQL, used by the tests."""

from erario.functions.plain_sql import clean_name
from erario.plans.plain_sql import ENTRY_CTES, MODEL_CTES

TREND_LINES_SQL = f"""
WITH {MODEL_CTES}
SELECT orgao, count(*) AS n_years, regr_slope(total_gastos, ano) AS slope,
    max(ano) + 1 AS forecast_ano,
    greatest(avg(total_gastos) + slope * (forecast_ano - avg(ano)), 0) AS forecast_total
FROM yearly GROUP BY orgao HAVING count(*) >= 3"""

LOG_TOTALS_SQL = """
SELECT codigo_orgao, ano, ln(sum(pago)) AS level FROM silver_gastos
WHERE pago > 0 AND codigo_orgao IS NOT NULL AND ano IS NOT NULL GROUP BY ALL"""

NEWEST_COMMITMENTS_SQL = """
SELECT codigo_orgao, ano, sum(empenhado) AS committed, sum(pago) AS paid FROM silver_gastos
WHERE empenhado > 0 AND pago > 0 AND codigo_orgao IS NOT NULL
GROUP BY codigo_orgao, ano QUALIFY ano = max(ano) OVER ()"""

ACTUAL_MONTHS_SQL = f"""
WITH {ENTRY_CTES}
SELECT orgao_superior, mes,
    coalesce(sum(pago) FILTER (ano = 2024 AND month(data_referencia) = mes), 0) AS actual_pago
FROM (SELECT *, unnest(range(1, 13)) AS mes FROM entries)
WHERE orgao_superior IN (SELECT orgao_superior FROM entries WHERE ano = 2023)
GROUP BY ALL"""

AGENCY_PROFILES_SQL = """
SELECT codigo_orgao, ln(avg(empenhado)) AS log_size,
    least(sum(liquidado) / sum(empenhado), 1) AS liquidation_rate,
    least(sum(pago) / sum(liquidado), 1) AS payment_rate
FROM silver_gastos WHERE codigo_orgao IS NOT NULL AND least(empenhado, liquidado, pago) > 0
GROUP BY ALL"""

CANDIDATE_PAIRS_SQL = f"""
SELECT pair_id, {clean_name("nome_a")} AS nome_a, {clean_name("nome_b")} AS nome_b
FROM name_pair_labels WHERE holdout OR same_agency IS NULL"""
