-- Each payer standardized with the saved scaling, and its nearest saved centre.
WITH standardized AS (
    SELECT id_pagador, feature, (value - mean_value) / CASE WHEN std_value = 0 THEN 1 ELSE std_value END AS z,
        centre_0, centre_1, centre_2, centre_3
    FROM (
        SELECT id_pagador, unnest(['nr_frequencia_compra', 'vl_ticket_medio', 'vl_medio_dias_atraso']) AS feature,
            unnest([nr_frequencia_compra, vl_ticket_medio, vl_medio_dias_atraso]) AS value
        FROM payer_profiles
    )
    JOIN segment_model USING (feature)
), distances AS (
    SELECT id_pagador, list(z ORDER BY feature) AS z,
        [sum((z - centre_0) ** 2 ORDER BY feature), sum((z - centre_1) ** 2 ORDER BY feature),
            sum((z - centre_2) ** 2 ORDER BY feature), sum((z - centre_3) ** 2 ORDER BY feature)] AS squares
    FROM standardized
    GROUP BY id_pagador
)
SELECT id_pagador, z, list_position(squares, list_min(squares)) - 1 AS nr_cluster FROM distances
