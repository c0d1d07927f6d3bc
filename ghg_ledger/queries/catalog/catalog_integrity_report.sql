UNPIVOT (
    SELECT count(*) - count(variable_uid) AS null_uid,
           count(*) - count(canonical) AS invalid_uid,
           count(*) FILTER (node_anulado) AS invalid_node_uid,
           count(*) - count(DISTINCT [variable_uid]) AS "repeat",
           count(*) FILTER (variable_uid IN (SELECT variable_uid FROM dim_variables_etf)) AS already_loaded
    FROM (${checked_variables})
) ON COLUMNS(*) INTO NAME problema VALUE filas
