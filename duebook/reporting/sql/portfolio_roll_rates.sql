-- Every receivable looked at on every month end.
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(dt_emissao)), DATE '2025-12-01', INTERVAL 1 MONTH)))
        AS month_end
    FROM accepted_receivables
), states AS (
    SELECT id_boleto, vl_nominal, month_end,
        CASE WHEN dt_pagamento <= month_end THEN 'paid'
            WHEN month_end - dt_vencimento <= 0 THEN 'current'
            WHEN month_end - dt_vencimento <= 30 THEN '1-30'
            WHEN month_end - dt_vencimento <= 60 THEN '31-60'
            WHEN month_end - dt_vencimento <= 90 THEN '61-90'
            ELSE 'over 90' END AS from_state
    FROM accepted_receivables
    JOIN month_ends ON dt_emissao <= month_end
), moves AS (
    SELECT *, lead(from_state) OVER (PARTITION BY id_boleto ORDER BY month_end) AS to_state FROM states
)
SELECT month_end, from_state, to_state, count(*) AS receivables, sum(vl_nominal)::DECIMAL(25, 2) AS volume,
    count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_state) AS roll_rate
FROM moves
WHERE from_state <> 'paid' AND to_state IS NOT NULL
GROUP BY month_end, from_state, to_state
