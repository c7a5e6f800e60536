WITH payers AS (
    SELECT id_pagador, count(*) AS receivables, count(*) FILTER (st_faixa_risco = 'ALTO') AS high_risk,
        (round(sum(10000 * score)::BIGINT / count(*)) / 10000)::DECIMAL(5, 4) AS mean_score,
        sum(CASE WHEN dt_pagamento IS NULL THEN vl_nominal ELSE 0 END)::DECIMAL(25, 2) AS open_volume,
        sum(CASE WHEN dt_pagamento IS NULL AND nr_dias_atraso > 0 THEN vl_nominal ELSE 0 END)::DECIMAL(25, 2)
            AS overdue_volume
    FROM scored_portfolio
    GROUP BY id_pagador
)
SELECT *, row_number() OVER (ORDER BY mean_score DESC, id_pagador) AS risk_position FROM payers
