WITH texts AS (
    SELECT *, element ->> 'data' AS day, element ->> 'valor' AS value
    FROM response_elements
    JOIN (VALUES (11, 'SELIC'), (433, 'IPCA'), (3698, 'DOLAR'), (24363, 'IBC-BR')) AS s (code, nm_indicador)
        USING (code)
    WHERE api = 'bank'
), parsed AS (
    SELECT response_id, pos, run_at, nm_indicador,
        CASE WHEN regexp_full_match(day, '\d{2}/\d{2}/\d{4}') AND day NOT LIKE '%0000'
            THEN try_strptime(day, '%d/%m/%Y')::DATE END AS dt_referencia,
        CASE WHEN regexp_full_match(value, '-?\d{1,13}(\.\d+)?') THEN value::DECIMAL(20, 6) END AS vl_indicador
    FROM texts
)
SELECT * FROM parsed
WHERE dt_referencia IS NOT NULL AND response_id NOT IN (
    SELECT response_id FROM parsed WHERE vl_indicador IS NULL OR (dt_referencia IS NULL AND nm_indicador <> 'SELIC')
)
