WITH both_ways AS (
    SELECT file_id, line_no,
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS by_comma,
        regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1) AS by_semicolon
    FROM csv_lines
), separated AS (
    SELECT l.file_id, l.line_no,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN CASE WHEN len(h.by_comma) >= 2 THEN l.by_comma ELSE l.by_semicolon END] AS fields
    FROM both_ways l
    JOIN both_ways h ON h.file_id = l.file_id AND h.line_no = 0
), headers AS (
    SELECT file_id, [list_position(fields, name) FOR name IN ['id_boleto', 'id_pagador', 'id_beneficiario',
        'vlr_nominal', 'vlr_baixa', 'dt_emissao', 'dt_vencimento', 'dt_pagamento', 'tipo_baixa']] AS places
    FROM separated
    WHERE line_no = 0
), records AS (
    SELECT file_id, line_no::INTEGER AS record_no, [nullif(fields[place], '') FOR place IN places] AS v
    FROM separated
    JOIN headers USING (file_id)
    WHERE line_no > 0 AND list_count(places) = 9
)
SELECT file_id, record_no, v[1] AS id_boleto, v[2] AS id_pagador, v[3] AS id_beneficiario,
    CASE WHEN regexp_full_match(v[4], '-?\d+(\.\d+)?') THEN v[4]::DOUBLE END AS vlr_nominal,
    CASE WHEN regexp_full_match(v[5], '-?\d+(\.\d+)?') THEN v[5]::DOUBLE END AS vlr_baixa,
    v[6] AS dt_emissao, v[7] AS dt_vencimento, v[8] AS dt_pagamento, v[9] AS tipo_baixa
FROM records
