"""Catalog descriptions of the warehouse relations and their columns."""

RELATIONS = {
    "gastos": "Cleaned expense records, each distinct record once, with amounts as numbers.",
    "de_para_orgaos": "The hand-kept lookup from spellings of agency names to canonical names.",
    "stg_gastos": "The cleaned records that have a positive payment.",
    "int_gastos_normalizado": (
        "Positive payments under canonical agency names, once per lookup row that lists the name."
    ),
    "fato_gastos_por_orgao_ano": "Payments added up per canonical agency, parent and year.",
    "dim_orgaos": "Each normalised agency and parent, with its years and its all-time total.",
    "resultado_testes": "The outcome of each data check in the latest run.",
    "dicionario_dados": "Every column of the sources and models, with its meaning and its nulls.",
}

COLUMNS = {
    "ano": "Budget year; null if the source gave none that could be read.",
    "orgao": "Name of the agency.",
    "codigo_orgao": "Code of the agency, as text with its leading zeros.",
    "orgao_superior": "Name of the ministry or other parent of the agency.",
    "codigo_orgao_superior": "Code of the parent, as text with its leading zeros.",
    "empenhado": "Amount committed, in reais.",
    "liquidado": "Amount verified as owed, in reais.",
    "pago": "Amount paid, in reais.",
    "nome_variante": "A spelling of an agency's name; it must match exactly.",
    "nome_padrao": "The canonical name for that spelling; null leaves the spelling as it is.",
    "total_gastos": "Sum of the payments, in reais.",
    "qtd_pagamentos": "Number of payments.",
    "ticket_medio": "Mean payment, in reais and not rounded.",
    "menor_pagamento": "Least payment, in reais.",
    "maior_pagamento": "Greatest payment, in reais.",
    "anos_com_dados": "Number of known years with a payment.",
    "primeiro_ano": "First year with a payment.",
    "ultimo_ano": "Last year with a payment.",
    "total_historico": "Sum of the payments of all years, undated ones too, in reais.",
}
