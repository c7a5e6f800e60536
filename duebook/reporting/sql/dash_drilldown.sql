SELECT coalesce(sg_uf, 'ALL') AS sg_uf, coalesce(ds_setor, 'ALL') AS ds_setor, coalesce(month, 'ALL') AS due_month,
    count(*) AS receivables, count(DISTINCT id_pagador) AS payers, sum(vl_inadimplencia)::BIGINT AS defaulted,
    sum(vl_nominal)::DECIMAL(25, 2) AS volume, avg(nr_dias_atraso) AS mean_days_late
FROM (SELECT *, strftime(dt_vencimento, '%Y-%m') AS month FROM portfolio) p
GROUP BY CUBE (p.sg_uf, p.ds_setor, month)
HAVING count(*) > 0
