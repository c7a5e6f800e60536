-- The rows of the export, the change feed and the inbox, cleaned, with the row rules that they break.
-- Inbox records appear once for each of the two as-of dates at which they are loaded.
WITH delivered AS (
    SELECT 'export' AS origin, DATE '2025-12-31' AS as_of, * FROM receivables
    UNION ALL BY NAME SELECT 'feed' AS origin, DATE '2026-01-31' AS as_of, * FROM receivable_updates
    UNION ALL BY NAME SELECT 'file' AS origin, DATE '2025-12-31' AS as_of, * FROM read_receivable_files
    UNION ALL BY NAME SELECT 'inbox' AS origin, DATE '2026-01-31' AS as_of, * FROM read_receivable_files
), dated AS (
    SELECT * EXCLUDE (dt_emissao, dt_vencimento, dt_pagamento),
        [CASE WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}') AND text >= '0001' THEN try_cast(text AS DATE) END
            FOR text IN [dt_emissao, dt_vencimento, dt_pagamento]] AS dates
    FROM delivered
), cleaned AS (
    SELECT * EXCLUDE (dates),
        try_cast(vlr_nominal::VARCHAR AS DECIMAL(15, 2)) AS vl_nominal,
        try_cast(CASE WHEN NOT isnan(vlr_baixa) THEN vlr_baixa::VARCHAR ELSE '0' END AS DECIMAL(15, 2)) AS vl_baixa,
        dates[1] AS dt_emissao, dates[2] AS dt_vencimento, dates[3] AS dt_pagamento,
        coalesce(nullif(tipo_baixa, ''), 'Não pago') AS tp_baixa,
        greatest(coalesce(dates[3], as_of) - dates[2], 0)::INTEGER AS nr_dias_atraso
    FROM dated
)
SELECT *, (nr_dias_atraso > 0)::INTEGER AS vl_inadimplencia, concat_ws(',',
    CASE WHEN '' IN (coalesce(id_boleto, ''), coalesce(id_pagador, ''), coalesce(id_beneficiario, ''))
        THEN 'id_missing' END,
    CASE WHEN greatest(length(id_boleto), length(id_pagador), length(id_beneficiario)) > 64 THEN 'id_too_long' END,
    CASE WHEN vlr_nominal IS NULL OR isnan(vlr_nominal) THEN 'amount_missing' END,
    CASE WHEN (NOT isnan(vlr_nominal) AND vl_nominal IS NULL) OR vl_baixa IS NULL THEN 'amount_overflow' END,
    CASE WHEN dt_emissao IS NULL THEN 'issue_date' END,
    CASE WHEN dt_vencimento IS NULL THEN 'due_date' END,
    CASE WHEN length(tp_baixa) > 100 THEN 'type_too_long' END,
    CASE WHEN nr_dias_atraso >= 100000 THEN 'days_overflow' END,
    CASE WHEN id_pagador <> '' AND id_pagador NOT IN (SELECT id_empresa FROM accepted_companies)
        THEN 'unknown_payer' END
) AS failed_rules
FROM cleaned
