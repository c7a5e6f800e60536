SELECT DISTINCT id_boleto, id_pagador, id_beneficiario, vl_nominal, vl_baixa, dt_emissao, dt_vencimento,
    dt_pagamento, tp_baixa, nr_dias_atraso, vl_inadimplencia, update_id, changed_at
FROM checked_receivables
WHERE origin = 'feed' AND failed_rules = ''
