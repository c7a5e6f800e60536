WITH national AS (SELECT * FROM indicators_in_force WHERE sg_uf = 'BR')
SELECT id_boleto, dt_vencimento,
    s.vl_indicador AS tax_selic, s.dt_referencia AS dt_selic,
    d.vl_indicador AS tax_dolar, d.dt_referencia AS dt_dolar,
    u.vl_indicador AS tax_desemprego, u.dt_referencia AS dt_desemprego,
    p.vl_indicador AS indice_pib, p.dt_referencia AS dt_pib
FROM accepted_receivables
LEFT JOIN national s ON s.day = dt_vencimento AND s.nm_indicador = 'SELIC'
LEFT JOIN national d ON d.day = dt_vencimento AND d.nm_indicador = 'DOLAR'
LEFT JOIN national u ON u.day = dt_vencimento AND u.nm_indicador = 'TAX_DESEMPREGO'
LEFT JOIN national p ON p.day = dt_vencimento AND p.nm_indicador = 'IBC-BR'
