SELECT count(*) AS payers, quantile_cont(vl_ticket_medio, 0.9375) AS limit_vip,
    quantile_cont(vl_medio_dias_atraso, 0.95) AS limit_late, quantile_cont(nr_frequencia_compra, 0.80) AS limit_loyal
FROM payer_profiles
