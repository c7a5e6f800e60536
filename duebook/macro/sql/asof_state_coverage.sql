SELECT nm_indicador, p.sg_uf, origin, count(*) AS receivables, avg(value) AS mean_value,
    max(day - dt_referencia)::INTEGER AS max_age_days
FROM portfolio p
JOIN state_lookups l ON l.day = p.dt_vencimento AND l.sg_uf = p.sg_uf
GROUP BY ALL
