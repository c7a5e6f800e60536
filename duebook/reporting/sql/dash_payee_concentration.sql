WITH exposures AS (
    SELECT id_beneficiario, id_pagador, sum(vl_nominal) AS volume,
        sum(vl_nominal) / sum(sum(vl_nominal)) OVER (PARTITION BY id_beneficiario) AS share
    FROM accepted_receivables
    WHERE vl_nominal > 0
    GROUP BY id_beneficiario, id_pagador
)
SELECT id_beneficiario, count(*) AS payers, sum(e.volume)::DECIMAL(25, 2) AS volume,
    first(id_pagador ORDER BY e.volume DESC, id_pagador DESC) AS largest_payer, max(share) AS largest_share,
    sum(share * share) AS herfindahl_index
FROM exposures e
GROUP BY id_beneficiario
