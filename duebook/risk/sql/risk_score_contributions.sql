-- Every receivable walked through every saved tree, with the credit of each step. A root credits the base.
WITH RECURSIVE walk AS (
    SELECT version_no, id_boleto, t.*, 'base' AS credited, probability::DECIMAL(20, 12) AS credit
    FROM version_features JOIN risk_trees t ON node_no = 1
    WHERE update_id IS NULL
    UNION ALL
    SELECT w.version_no, w.id_boleto, child.*, w.feature,
        child.probability::DECIMAL(13, 12) - w.probability::DECIMAL(13, 12)
    FROM walk w
    JOIN feature_values v ON v.version_no = w.version_no AND v.feature = w.feature
    JOIN risk_trees child
        ON child.tree_no = w.tree_no AND child.node_no = 2 * w.node_no + (coalesce(v.value, 0) > w.threshold)::INTEGER
), shares AS (
    SELECT id_boleto, credited,
        round(sum(1000000 * credit) / (SELECT count(*) FROM risk_trees WHERE node_no = 1)) / 1000000 AS share
    FROM walk
    GROUP BY id_boleto, credited
)
SELECT id_boleto, vl_probabilidade_inadimplencia,
    (max(share) FILTER (credited = 'base'))::DECIMAL(9, 6) AS base_score,
    coalesce(max(share) FILTER (credited = 'vl_nominal'), 0)::DECIMAL(9, 6) AS from_vl_nominal,
    coalesce(max(share) FILTER (credited = 'nr_prazo_dias'), 0)::DECIMAL(9, 6) AS from_nr_prazo_dias,
    coalesce(max(share) FILTER (credited = 'vl_score_materialidade'), 0)::DECIMAL(9, 6) AS from_vl_score_materialidade,
    coalesce(max(share) FILTER (credited = 'vl_score_quantidade'), 0)::DECIMAL(9, 6) AS from_vl_score_quantidade,
    coalesce(max(share) FILTER (credited = 'tax_selic'), 0)::DECIMAL(9, 6) AS from_tax_selic,
    coalesce(max(share) FILTER (credited = 'tax_dolar'), 0)::DECIMAL(9, 6) AS from_tax_dolar,
    coalesce(max(share) FILTER (credited = 'tax_desemprego'), 0)::DECIMAL(9, 6) AS from_tax_desemprego,
    coalesce(max(share) FILTER (credited = 'indice_pib'), 0)::DECIMAL(9, 6) AS from_indice_pib,
    coalesce(max(share) FILTER (credited = 'var_varejo'), 0)::DECIMAL(9, 6) AS from_var_varejo,
    coalesce(max(share) FILTER (credited = 'var_industria'), 0)::DECIMAL(9, 6) AS from_var_industria,
    coalesce(max(share) FILTER (credited = 'var_servicos'), 0)::DECIMAL(9, 6) AS from_var_servicos,
    coalesce(max(share) FILTER (credited = 'var_agro'), 0)::DECIMAL(9, 6) AS from_var_agro,
    coalesce(max(share) FILTER (credited = 'var_pecuaria'), 0)::DECIMAL(9, 6) AS from_var_pecuaria,
    coalesce(max(share) FILTER (credited = 'vl_sentimento_setorial'), 0)::DECIMAL(9, 6) AS from_vl_sentimento_setorial,
    coalesce(max(share) FILTER (credited = 'vl_setor_macro'), 0)::DECIMAL(9, 6) AS from_vl_setor_macro
FROM risk_score_saved
JOIN shares USING (id_boleto)
GROUP BY id_boleto, vl_probabilidade_inadimplencia
