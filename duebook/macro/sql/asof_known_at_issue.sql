WITH national AS (
    SELECT * FROM indicator_runs WHERE sg_uf = 'BR'
), known_runs AS (
    SELECT dt_emissao, nm_indicador, max(run_at) AS run_at
    FROM (SELECT DISTINCT dt_emissao FROM accepted_receivables)
    JOIN national ON run_at < dt_emissao::TIMESTAMP
    GROUP BY ALL
), known AS (
    SELECT dt_emissao, nm_indicador, vl_indicador::DECIMAL(20, 6) AS value
    FROM known_runs
    JOIN national USING (nm_indicador, run_at)
    WHERE dt_referencia <= dt_emissao
    QUALIFY row_number() OVER (PARTITION BY dt_emissao, nm_indicador ORDER BY dt_referencia DESC, vl_indicador DESC) = 1
)
SELECT id_boleto, dt_emissao,
    max(value) FILTER (nm_indicador = 'SELIC') AS tax_selic,
    max(value) FILTER (nm_indicador = 'DOLAR') AS tax_dolar,
    max(value) FILTER (nm_indicador = 'TAX_DESEMPREGO') AS tax_desemprego,
    max(value) FILTER (nm_indicador = 'IBC-BR') AS indice_pib
FROM accepted_receivables
LEFT JOIN known USING (dt_emissao)
GROUP BY ALL
