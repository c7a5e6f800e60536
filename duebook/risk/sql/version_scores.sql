-- Every version walked through every saved tree, one level at a time.
WITH RECURSIVE walk AS (
    SELECT version_no, t.* FROM version_features JOIN risk_trees t ON node_no = 1
    UNION ALL
    SELECT w.version_no, child.*
    FROM walk w
    JOIN feature_values v ON v.version_no = w.version_no AND v.feature = w.feature
    JOIN risk_trees child
        ON child.tree_no = w.tree_no AND child.node_no = 2 * w.node_no + (coalesce(v.value, 0) > w.threshold)::INTEGER
), scores AS (
    SELECT version_no, (round(sum(10000 * probability::DECIMAL(13, 12)) / count(*)) / 10000)::DECIMAL(5, 4) AS score
    FROM (SELECT version_no, tree_no, arg_max(probability, node_no) AS probability FROM walk GROUP BY ALL)
    GROUP BY version_no
)
SELECT update_id, id_boleto, score AS vl_probabilidade_inadimplencia,
    CASE WHEN score > 0.7 THEN 'ALTO' WHEN score > 0.3 THEN 'MEDIO' ELSE 'BAIXO' END AS st_faixa_risco,
    coalesce(nullif(rtrim(concat(
        CASE WHEN vl_score_quantidade < 100 THEN 'Histórico de pagamentos insuficiente. ' END,
        CASE WHEN negative_news THEN 'Notícias negativas no setor (' || ds_setor_motivo || '). ' END,
        CASE WHEN ds_setor_motivo = 'AGRO' AND var_agro < 0 THEN 'Quebra de safra. ' END,
        CASE WHEN tax_selic > 12 THEN 'Pressão de Juros Altos. ' END
    )), ''), CASE WHEN score > 0.5 THEN 'Análise estatística geral de risco.' ELSE 'Bons indicadores gerais.' END)
        AS ds_principal
FROM version_features
JOIN scores USING (version_no)
