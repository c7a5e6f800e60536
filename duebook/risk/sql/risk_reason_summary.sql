SELECT st_faixa_risco, reason, count(*) AS receivables, count(DISTINCT id_pagador) AS payers,
    sum(vl_nominal)::DECIMAL(25, 2) AS volume, avg(vl_inadimplencia) AS default_rate
FROM (SELECT *, unnest(string_split(ds_principal[:-2], '. ')) AS reason FROM scored_portfolio)
GROUP BY ALL
