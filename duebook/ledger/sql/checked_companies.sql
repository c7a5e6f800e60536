-- Every raw company row, cleaned, with the row rules that it breaks.
WITH numbers AS (
    SELECT id_cnpj, uf,
        CASE WHEN cd_cnae_prin IS NULL OR isnan(cd_cnae_prin) THEN 0 ELSE cd_cnae_prin END AS cnae,
        CASE WHEN score_materialidade_v2 IS NULL OR isnan(score_materialidade_v2) THEN 0
            ELSE score_materialidade_v2 END AS by_value,
        CASE WHEN score_quantidade_v2 IS NULL OR isnan(score_quantidade_v2) THEN 0
            ELSE score_quantidade_v2 END AS by_count
    FROM companies
), cleaned AS (
    SELECT id_cnpj, uf, cnae,
        lpad(try_cast(trunc(cnae) AS BIGINT)::VARCHAR, 7, '0') AS cd_cnae,
        CASE WHEN coalesce(uf, '') = '' THEN 'ND' ELSE upper(trim(uf, E' \t\r\n')) END AS sg_uf,
        try_cast(by_value::VARCHAR AS DECIMAL(10, 2)) AS vl_score_materialidade,
        try_cast(by_count::VARCHAR AS DECIMAL(10, 2)) AS vl_score_quantidade
    FROM numbers
)
SELECT * EXCLUDE (cnae), concat_ws(',',
    CASE WHEN coalesce(id_cnpj, '') = '' THEN 'id_missing' END,
    CASE WHEN length(id_cnpj) > 64 THEN 'id_too_long' END,
    CASE WHEN cnae < 0 OR cnae >= 10000000 THEN 'cnae_range' END,
    CASE WHEN sg_uf <> 'ND' AND sg_uf NOT IN (SELECT code FROM place_codes) THEN 'uf_domain' END,
    CASE WHEN vl_score_materialidade IS NULL OR vl_score_quantidade IS NULL THEN 'score_overflow' END
) AS failed_rules
FROM cleaned
