-- What each collection run has to store.
SELECT sg_uf, dt_referencia, nm_indicador, vl_indicador, run_at FROM statistics_rows WHERE dt_referencia IS NOT NULL
UNION ALL
SELECT 'BR', dt_referencia, nm_indicador, vl_indicador, run_at FROM bank_series_rows WHERE nm_indicador <> 'SELIC'
UNION ALL
SELECT 'BR', month, 'SELIC', (sign(total) * ((2 * abs(total) + n) // (2 * n)))::DECIMAL(20, 0) * 0.000001, run_at
FROM (
    SELECT run_at, date_trunc('month', dt_referencia)::DATE AS month,
        sum((vl_indicador * 1000000)::HUGEINT) AS total, count(*) AS n
    FROM bank_series_rows
    WHERE nm_indicador = 'SELIC'
    GROUP BY ALL
)
