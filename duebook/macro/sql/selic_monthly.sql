WITH days AS (
    SELECT response_id, date_trunc('month', dt_referencia)::DATE AS month_start, vl_indicador
    FROM bank_series_rows
    WHERE nm_indicador = 'SELIC'
), months AS (
    SELECT response_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM days
    GROUP BY response_id
)
SELECT response_id, month_start, count(vl_indicador) AS observations, avg(vl_indicador) AS mean_rate
FROM months
LEFT JOIN days USING (response_id, month_start)
GROUP BY ALL
