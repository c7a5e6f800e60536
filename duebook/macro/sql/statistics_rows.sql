WITH texts AS (
    SELECT *, element ->> 'V' AS value, element ->> 'D1N' AS period_text,
        string_split(element ->> 'D1N', ' ') AS pieces, coalesce(element ->> 'D4N', element ->> 'D3N') AS place
    FROM response_elements
    JOIN (VALUES (1092, 'IND_PECUARIA'), (5906, 'IND_SERVICOS'), (6381, 'TAX_DESEMPREGO'), (6588, 'IND_AGRO'),
        (8880, 'IND_VAREJO'), (8888, 'IND_INDUSTRIA')) AS t (code, nm_indicador) USING (code)
    WHERE api = 'statistics' AND pos > 0
), months AS (
    SELECT unnest(range(1, 13)) AS month, unnest(['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho',
        'julho', 'agosto', 'setembro', 'outubro', 'novembro', 'dezembro']) AS name
)
SELECT response_id, pos, run_at, nm_indicador, coalesce(p.code, 'ND') AS sg_uf, period_text,
    CASE WHEN regexp_full_match(pieces[-1], '[1-9]\d{3}')
        THEN make_date(pieces[-1]::INTEGER, coalesce(month, 1), 1) END AS dt_referencia,
    (CASE WHEN regexp_full_match(value, '-?\d{1,13}(\.\d+)?') THEN value ELSE '0' END)::DECIMAL(20, 6) AS vl_indicador
FROM texts
LEFT JOIN place_codes p ON p.name = place
LEFT JOIN months m ON string_split(lower(pieces[1]), '-')[-1] IN (m.name, m.name[:3])
