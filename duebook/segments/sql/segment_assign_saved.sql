SELECT id_boleto, id_pagador, nr_cluster,
    concat(ds_perfil, CASE WHEN role = 'noise' THEN ' [ALERTA ANOMALIA]' END) AS ds_perfil,
    (role = 'noise')::INTEGER AS flag_anomalia
FROM accepted_receivables
JOIN saved_clusters USING (id_pagador)
JOIN density_roles USING (id_pagador)
JOIN segment_summary_saved USING (nr_cluster)
WHERE scaling = 'saved'
