SELECT id_pagador,
    CASE WHEN id_pagador IN (SELECT id_cnpj FROM companies) THEN 'company_rejected' ELSE 'not_registered' END AS cause,
    count(*) AS raw_rows,
    count(DISTINCT id_boleto) FILTER (id_boleto <> '') AS distinct_receivables
FROM receivables
WHERE id_pagador <> '' AND id_pagador NOT IN (SELECT id_empresa FROM accepted_companies)
GROUP BY id_pagador
