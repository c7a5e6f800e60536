SELECT id_pagador, mean_score,
    CASE WHEN mean_score > 0.7 THEN 'ALTO' WHEN mean_score > 0.3 THEN 'MEDIO' ELSE 'BAIXO' END AS alert_level,
    id_boleto, ds_principal, vl_sentimento_setor, tax_selic, tax_dolar,
    concat('Risco ', alert_level, ', com score médio de ', mean_score, '; sentimento do setor em ', vl_sentimento_setor,
        '; Selic em ' || tax_selic, '; dólar em ' || tax_dolar, ' no último vencimento.') AS alert_text
FROM dash_payer_risk
JOIN scored_portfolio USING (id_pagador)
JOIN sector_sentiment_30d USING (id_boleto)
JOIN asof_national_rates USING (id_boleto, dt_vencimento)
QUALIFY row_number() OVER (PARTITION BY id_pagador ORDER BY dt_vencimento DESC, id_boleto DESC) = 1
