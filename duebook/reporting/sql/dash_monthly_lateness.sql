SELECT date_trunc('month', dt_vencimento)::DATE AS due_month, count(*) AS receivables,
    sum(vl_nominal)::DECIMAL(25, 2) AS volume, avg(nr_dias_atraso) AS mean_days_late,
    avg(vl_inadimplencia) AS default_rate
FROM accepted_receivables
GROUP BY ALL
