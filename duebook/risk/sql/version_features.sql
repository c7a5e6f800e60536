-- The features of every loaded receivable (update_id null) and of every valid message of the change feed.
WITH versions AS (
    SELECT * FROM accepted_receivables UNION ALL BY NAME SELECT * FROM valid_updates
), national AS (
    SELECT day,
        max(vl_indicador) FILTER (nm_indicador = 'SELIC')::DOUBLE AS tax_selic,
        max(vl_indicador) FILTER (nm_indicador = 'DOLAR')::DOUBLE AS tax_dolar,
        max(vl_indicador) FILTER (nm_indicador = 'TAX_DESEMPREGO')::DOUBLE AS tax_desemprego,
        max(vl_indicador) FILTER (nm_indicador = 'IBC-BR')::DOUBLE AS indice_pib
    FROM indicators_in_force
    WHERE sg_uf = 'BR'
    GROUP BY day
), by_state AS (
    SELECT day, sg_uf,
        max(value) FILTER (nm_indicador = 'IND_VAREJO') AS var_varejo,
        max(value) FILTER (nm_indicador = 'IND_INDUSTRIA') AS var_industria,
        max(value) FILTER (nm_indicador = 'IND_SERVICOS') AS var_servicos,
        max(value) FILTER (nm_indicador = 'IND_AGRO') AS var_agro,
        max(value) FILTER (nm_indicador = 'IND_PECUARIA') AS var_pecuaria
    FROM state_lookups
    GROUP BY ALL
)
SELECT row_number() OVER () AS version_no, update_id, ds_setor_motivo, negative_news,
    id_boleto, vl_nominal, (dt_vencimento - dt_emissao)::INTEGER AS nr_prazo_dias,
    c.* EXCLUDE (id_empresa), vl_setor_macro, n.* EXCLUDE (day), b.* EXCLUDE (day, sg_uf),
    coalesce(mean_sentiment, 0) AS vl_sentimento_setorial, vl_inadimplencia AS target
FROM versions
JOIN accepted_companies c ON c.id_empresa = id_pagador
JOIN company_sectors s ON s.id_empresa = id_pagador
LEFT JOIN national n ON n.day = dt_vencimento
LEFT JOIN by_state b ON b.day = dt_vencimento AND b.sg_uf = c.sg_uf
LEFT JOIN news_windows w ON w.day = dt_vencimento AND w.ds_setor = s.ds_setor
