WITH histories AS (
    SELECT d.id_pagador, d.dt_emissao, count(h.id_boleto) AS prior_count, avg(vl_nominal) AS prior_mean_ticket,
        max(vl_nominal) AS prior_max_ticket, count(*) FILTER (dt_pagamento < d.dt_emissao) AS paid_count,
        avg(nr_dias_atraso) FILTER (dt_pagamento < d.dt_emissao) AS paid_mean_days_late
    FROM (SELECT DISTINCT id_pagador, dt_emissao FROM accepted_receivables) d
    LEFT JOIN accepted_receivables h ON h.id_pagador = d.id_pagador AND h.dt_emissao < d.dt_emissao
    GROUP BY ALL
)
SELECT id_boleto, h.* EXCLUDE (dt_emissao) FROM accepted_receivables JOIN histories h USING (id_pagador, dt_emissao)
