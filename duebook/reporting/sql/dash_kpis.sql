SELECT count(*) AS receivables, count(DISTINCT id_pagador) AS payers, sum(vl_nominal)::DECIMAL(25, 2) AS volume,
    avg(score) AS mean_score, avg(vl_inadimplencia) AS default_rate, avg(vl_sentimento_setor) AS sentiment_index
FROM scored_portfolio
JOIN sector_sentiment_30d USING (id_boleto)
