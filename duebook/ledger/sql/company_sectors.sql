WITH named AS (
    SELECT id_empresa, cd_cnae, CASE
        WHEN division BETWEEN 1 AND 3 THEN 'AGRO'
        WHEN division BETWEEN 5 AND 33 OR division BETWEEN 41 AND 43 THEN 'INDUSTRIA'
        WHEN division BETWEEN 45 AND 47 THEN 'VAREJO'
        WHEN division >= 49 THEN 'SERVICOS'
        ELSE 'MERCADO' END AS ds_setor
    FROM (SELECT *, cd_cnae::INTEGER // 100000 AS division FROM accepted_companies)
)
SELECT *,
    list_position(['AGRO', 'INDUSTRIA', 'VAREJO', 'SERVICOS', 'MERCADO'], ds_setor) AS vl_setor_macro,
    replace(ds_setor, 'MERCADO', 'OUTROS') AS ds_setor_motivo
FROM named
