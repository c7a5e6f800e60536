WITH delivered AS (
    SELECT nm_indicador, 'BR' AS sg_uf, dt_referencia, run_at, vl_indicador FROM bank_series_rows
    UNION ALL
    SELECT nm_indicador, sg_uf,
        CASE WHEN regexp_full_match(period_text, '[1-4]º trimestre \d{4}')
            THEN make_date(year(dt_referencia), 3 * period_text[1]::INTEGER, 1) ELSE dt_referencia END,
        run_at, vl_indicador
    FROM statistics_rows
), vintages AS (
    SELECT nm_indicador, sg_uf, dt_referencia, run_at, max(vl_indicador) AS value,
        lag(max(vl_indicador)) OVER (PARTITION BY nm_indicador, sg_uf, dt_referencia ORDER BY run_at) AS previous
    FROM delivered
    WHERE dt_referencia IS NOT NULL
    GROUP BY nm_indicador, sg_uf, dt_referencia, run_at
)
SELECT nm_indicador, sg_uf, dt_referencia, arg_max(value, run_at) AS vl_indicador,
    arg_min(value, run_at) AS initial_value, min(run_at) AS first_run_at, max(run_at) AS last_run_at,
    count(*) FILTER (value <> previous) AS revisions
FROM vintages
GROUP BY ALL
