WITH sizes AS (
    SELECT (SELECT count(*) FROM dim_variables_etf) AS old_variables,
           (SELECT count(*) FROM fact_valores_etf) AS reported,
           (SELECT count(*) FROM fact_datos_actividad) AS activity,
           count(DISTINCT canonical) AS new_variables
    FROM (${checked_variables})
    WHERE sector IN ('agriculture', 'lulucf')
)
SELECT 'dim_variables_etf' AS tabla, old_variables AS filas_antes,
       if(old_variables = 0, new_variables, old_variables) AS filas_sin_permiso, new_variables AS filas_despues
FROM sizes
UNION ALL SELECT 'fact_valores_etf', reported, if(old_variables = 0, 0, reported), 0 FROM sizes
UNION ALL SELECT 'fact_datos_actividad', activity, activity, activity FROM sizes
