SELECT id_boleto, p.sg_uf,
    max(value_without_lookahead) FILTER (nm_indicador = 'IND_VAREJO') AS var_varejo,
    max(value_without_lookahead) FILTER (nm_indicador = 'IND_INDUSTRIA') AS var_industria,
    max(value_without_lookahead) FILTER (nm_indicador = 'IND_SERVICOS') AS var_servicos,
    max(value_without_lookahead) FILTER (nm_indicador = 'IND_AGRO') AS var_agro,
    max(value_without_lookahead) FILTER (nm_indicador = 'IND_PECUARIA') AS var_pecuaria
FROM portfolio p
JOIN state_lookups l ON l.day = p.dt_vencimento AND l.sg_uf = p.sg_uf
GROUP BY ALL
