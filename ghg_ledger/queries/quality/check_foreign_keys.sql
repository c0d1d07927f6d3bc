WITH mentions AS (
    UNPIVOT (SELECT 'fact_datos_actividad' AS tabla, dato_actividad_id AS fila_id,
                    CAST(COLUMNS(['version_id', 'anho', 'departamento_id', 'categoria_id']) AS VARCHAR)
             FROM fact_datos_actividad
             UNION ALL BY NAME
             SELECT 'fact_valores_etf' AS tabla, valor_etf_id AS fila_id,
                    CAST(COLUMNS(['version_id', 'anho', 'variable_etf_id']) AS VARCHAR)
             FROM fact_valores_etf
             UNION ALL BY NAME
             SELECT 'json_generados' AS tabla, json_id AS fila_id, CAST(version_id AS VARCHAR) AS version_id
             FROM json_generados
             UNION ALL BY NAME
             SELECT 'dim_categorias_ipcc' AS tabla, categoria_id AS fila_id, codigo_padre FROM dim_categorias_ipcc)
    ON COLUMNS(* EXCLUDE (tabla, fila_id)) INTO NAME columna VALUE valor
), existing AS (
    SELECT 'codigo_padre' AS columna, codigo_ipcc AS valor FROM dim_categorias_ipcc
    UNION ALL SELECT 'version_id', CAST(version_id AS VARCHAR) FROM dim_versiones
    UNION ALL SELECT 'anho', CAST(unnest(range(1990, 2025)) AS VARCHAR)
    UNION ALL SELECT 'departamento_id', CAST(departamento_id AS VARCHAR) FROM dim_departamentos
    UNION ALL SELECT 'categoria_id', CAST(categoria_id AS VARCHAR) FROM dim_categorias_ipcc
    UNION ALL SELECT 'variable_etf_id', CAST(variable_etf_id AS VARCHAR) FROM dim_variables_etf
)
SELECT * FROM mentions ANTI JOIN existing USING (columna, valor)
