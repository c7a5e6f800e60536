-- The model features in long form.
SELECT version_no, update_id, feature, value
FROM (
    SELECT version_no, update_id, COLUMNS('^(vl|nr|tax|indice|var)_')::DOUBLE FROM version_features
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (version_no, update_id))))
