SELECT * FROM (
    SELECT DISTINCT id_boleto, id_pagador, id_beneficiario, vl_nominal, vl_baixa, dt_emissao, dt_vencimento,
        dt_pagamento, tp_baixa, nr_dias_atraso, vl_inadimplencia
    FROM checked_receivables
    WHERE origin = 'export' AND failed_rules = ''
)
QUALIFY count(*) OVER (PARTITION BY id_boleto) = 1
