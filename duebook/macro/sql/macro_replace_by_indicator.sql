SELECT sg_uf, dt_referencia, nm_indicador, vl_indicador::DECIMAL(20, 6) AS vl_indicador, run_at
FROM indicator_runs
QUALIFY run_at = max(run_at) OVER (PARTITION BY nm_indicador)
