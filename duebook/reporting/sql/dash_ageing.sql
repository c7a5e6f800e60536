SELECT ds_setor,
    CASE WHEN nr_dias_atraso > 180 THEN 'over 180' WHEN nr_dias_atraso > 90 THEN '91-180'
        WHEN nr_dias_atraso > 60 THEN '61-90' WHEN nr_dias_atraso > 30 THEN '31-60'
        WHEN nr_dias_atraso > 0 THEN '1-30' ELSE 'not due' END AS days_overdue,
    count(*) AS receivables, count(DISTINCT id_pagador) AS payers, sum(vl_nominal)::DECIMAL(25, 2) AS volume
FROM portfolio
WHERE dt_pagamento IS NULL
GROUP BY ALL
