WITH history AS (
    SELECT id_boleto, DATE '2025-12-31' AS dt_processamento, * EXCLUDE (id_boleto) FROM risk_score_saved
    UNION ALL
    SELECT id_boleto, DATE '2026-01-31', * EXCLUDE (id_boleto, update_id) FROM version_scores
    WHERE update_id IN (SELECT update_id FROM merge_receivable_updates)
)
SELECT *, row_number() OVER (PARTITION BY id_boleto ORDER BY dt_processamento DESC) = 1 AS is_latest FROM history
