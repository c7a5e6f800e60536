-- The report over the loaded receivables and over the merged ones, both with the scores and segments of the load.
WITH reported AS (
    SELECT false AS merged, * FROM accepted_receivables
    UNION ALL BY NAME SELECT true AS merged, * FROM merge_receivable_updates
)
SELECT merged, id_boleto, vl_nominal, dt_emissao, dt_vencimento, nr_dias_atraso,
    CASE vl_inadimplencia WHEN 0 THEN 'Em Dia' ELSE 'Inadimplente' END AS st_pagamento,
    c.id_empresa, c.cd_cnae, sg_uf, s.ds_setor AS ds_setor_economico,
    coalesce(vl_probabilidade_inadimplencia, 0)::DECIMAL(5, 4) AS vl_score_risco,
    coalesce(st_faixa_risco, 'N/A') AS ds_faixa_risco,
    coalesce(ds_principal, 'Em análise') AS ds_motivo_risco,
    coalesce(ds_perfil, 'Não Classificado') AS ds_perfil_comportamental,
    coalesce(own.rounded_sentiment, 0)::DECIMAL(5, 4) AS vl_sentimento_setor,
    coalesce(market.mood, 'Neutro') AS ds_humor_mercado
FROM reported r
JOIN accepted_companies c ON c.id_empresa = r.id_pagador
JOIN company_sectors s ON s.id_empresa = r.id_pagador
LEFT JOIN risk_score_saved USING (id_boleto)
LEFT JOIN segment_assign_saved USING (id_boleto)
LEFT JOIN news_windows own ON own.day = dt_vencimento AND own.ds_setor = s.ds_setor
LEFT JOIN news_windows market ON market.day = dt_vencimento AND market.ds_setor IS NULL
