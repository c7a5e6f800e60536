SELECT ds_setor, sg_uf, count(*) AS receivables, count(DISTINCT id_pagador) AS payers,
    sum(vl_nominal)::DECIMAL(25, 2) AS volume, (rank() OVER (ORDER BY sum(vl_nominal) DESC))::INTEGER AS volume_rank
FROM scored_portfolio
JOIN sector_sentiment_30d USING (id_boleto, ds_setor)
WHERE st_faixa_risco = 'BAIXO' AND vl_sentimento_setor >= 0
GROUP BY ds_setor, sg_uf
