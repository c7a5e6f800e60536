-- Core, border or noise by comparing all pairs, under the payers' own scaling and under the saved one.
WITH points AS (
    SELECT 'own' AS scaling, id_pagador, z_frequency AS x, z_ticket AS y, z_late AS z FROM payer_zscores
    UNION ALL
    SELECT 'saved', id_pagador, z[1], z[2], z[3] FROM saved_clusters
), counted AS (
    SELECT a.scaling, a.id_pagador, a.x, a.y, a.z, count(*) >= 15 AS is_core
    FROM points a
    JOIN points b ON a.scaling = b.scaling
        AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z) <= 36
    GROUP BY ALL
)
SELECT scaling, id_pagador, 'core' AS role FROM counted WHERE is_core
UNION ALL
SELECT a.scaling, a.id_pagador, CASE WHEN bool_or(b.is_core) THEN 'border' ELSE 'noise' END
FROM counted a
JOIN counted b ON a.scaling = b.scaling
    AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z) <= 36
WHERE NOT a.is_core
GROUP BY ALL
