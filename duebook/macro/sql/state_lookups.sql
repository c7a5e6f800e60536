-- Every state index for every place and due date, with its fallback over all dates and over past dates only.
WITH means AS (
    SELECT day, nm_indicador, avg(vl_indicador) AS overall, avg(vl_indicador) FILTER (dt_referencia <= day) AS so_far
    FROM due_days
    JOIN load_macro ON nm_indicador <> 'IND_INDUSTRIA'
    GROUP BY ALL
), wanted AS (
    SELECT *, unnest(['IND_VAREJO', 'IND_INDUSTRIA', 'IND_SERVICOS', 'IND_AGRO', 'IND_PECUARIA']) AS nm_indicador
    FROM (
        SELECT DISTINCT dt_vencimento AS day, sg_uf
        FROM checked_receivables
        JOIN accepted_companies ON id_empresa = id_pagador
    )
)
SELECT w.*,
    coalesce(s.vl_indicador::DOUBLE, n.vl_indicador::DOUBLE, overall) AS value,
    coalesce(s.vl_indicador::DOUBLE, n.vl_indicador::DOUBLE, so_far) AS value_without_lookahead,
    coalesce(s.dt_referencia, n.dt_referencia) AS dt_referencia,
    CASE WHEN s.day IS NOT NULL THEN 'state' WHEN n.day IS NOT NULL THEN 'national'
        WHEN overall IS NOT NULL THEN 'mean' ELSE 'none' END AS origin
FROM wanted w
LEFT JOIN indicators_in_force s ON s.day = w.day AND s.nm_indicador = w.nm_indicador AND s.sg_uf = w.sg_uf
LEFT JOIN indicators_in_force n
    ON n.day = w.day AND n.nm_indicador = w.nm_indicador AND n.sg_uf = 'BR' AND n.nm_indicador = 'IND_INDUSTRIA'
LEFT JOIN means m ON m.day = w.day AND m.nm_indicador = w.nm_indicador
