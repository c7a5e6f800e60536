SELECT ds_faixa_risco, ds_perfil_comportamental, count(*) AS receivables, count(DISTINCT id_empresa) AS payers,
    count(*) FILTER (st_pagamento = 'Inadimplente') AS defaulted, sum(vl_nominal)::DECIMAL(25, 2) AS volume,
    avg(vl_score_risco) AS mean_score
FROM report_view
GROUP BY ALL
