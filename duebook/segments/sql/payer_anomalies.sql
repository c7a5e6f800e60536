SELECT id_pagador, role, (role = 'noise')::INTEGER AS flag_anomalia FROM density_roles WHERE scaling = 'own'
