SELECT id_pagador,
    coalesce((f - avg(f) OVER ()) / nullif(stddev_pop(f) OVER (), 0), 0) AS z_frequency,
    coalesce((t - avg(t) OVER ()) / nullif(stddev_pop(t) OVER (), 0), 0) AS z_ticket,
    coalesce((l - avg(l) OVER ()) / nullif(stddev_pop(l) OVER (), 0), 0) AS z_late
FROM payer_profiles AS profiles (id_pagador, f, t, l)
