SELECT sg_uf, count(*) AS receivables, sum(vl_inadimplencia)::BIGINT AS defaulted,
    avg(vl_inadimplencia) AS default_rate,
    sum(vl_nominal)::DECIMAL(25, 2) AS volume, sum(vl_nominal * vl_inadimplencia)::DECIMAL(25, 2) AS defaulted_volume
FROM portfolio
GROUP BY sg_uf
