SELECT * FROM (
    SELECT DISTINCT id_cnpj AS id_empresa, cd_cnae, sg_uf, vl_score_materialidade, vl_score_quantidade
    FROM checked_companies
    WHERE failed_rules = ''
)
QUALIFY count(*) OVER (PARTITION BY id_empresa) = 1
