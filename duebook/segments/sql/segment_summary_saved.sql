SELECT nr_cluster,
    CASE WHEN avg(vl_ticket_medio) > (SELECT limit_vip FROM payer_limits) THEN 'Cliente VIP (Ticket Alto)'
        WHEN avg(vl_medio_dias_atraso) > (SELECT limit_late FROM payer_limits) THEN 'Perfil Devedor/Atrasado'
        WHEN avg(nr_frequencia_compra) > (SELECT limit_loyal FROM payer_limits) THEN 'Cliente Recorrente/Fiel'
        ELSE 'Cliente Padrão/Esporádico' END AS ds_perfil,
    count(*) AS payers, sum(n)::BIGINT AS receivables, sum(volume)::DECIMAL(25, 2) AS volume,
    avg(nr_frequencia_compra) AS mean_frequency, avg(vl_ticket_medio) AS mean_ticket,
    avg(vl_medio_dias_atraso) AS mean_days_late
FROM saved_clusters
JOIN payer_profiles USING (id_pagador)
JOIN (SELECT id_pagador, count(*) AS n, sum(vl_nominal) AS volume FROM accepted_receivables GROUP BY ALL)
    USING (id_pagador)
GROUP BY nr_cluster
