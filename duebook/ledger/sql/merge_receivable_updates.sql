WITH winners AS (
    SELECT * EXCLUDE (changed_at) FROM valid_updates
    QUALIFY row_number() OVER (PARTITION BY id_boleto ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (update_id),
    CASE WHEN id_boleto IN (SELECT id_boleto FROM accepted_receivables) THEN 'updated' ELSE 'inserted' END AS action,
    update_id
FROM winners
UNION ALL
SELECT * REPLACE (
        greatest(coalesce(dt_pagamento, DATE '2026-01-31') - dt_vencimento, 0)::INTEGER AS nr_dias_atraso,
        (coalesce(dt_pagamento, DATE '2026-01-31') > dt_vencimento)::INTEGER AS vl_inadimplencia
    ), 'kept', NULL
FROM accepted_receivables
WHERE id_boleto NOT IN (SELECT id_boleto FROM winners)
