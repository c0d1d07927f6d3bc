WITH rules AS (
    SELECT unnest(['version', 'version_activa', 'departamento', 'categoria', 'variable', 'valor', 'actividad', 'staging']) AS regla
), row_keys AS (
    SELECT 'version' AS regla, [nombre_version] AS parts FROM dim_versiones
    UNION ALL SELECT 'version_activa', ['true'] FROM dim_versiones WHERE activa
    UNION ALL SELECT 'departamento', [codigo_dep] FROM dim_departamentos
    UNION ALL SELECT 'categoria', [codigo_ipcc] FROM dim_categorias_ipcc
    UNION ALL SELECT 'variable', [variable_uid] FROM dim_variables_etf
    UNION ALL SELECT 'valor', CAST([version_id, variable_etf_id, anho] AS VARCHAR[]) FROM fact_valores_etf
    UNION ALL SELECT 'actividad', CAST([version_id, anho, departamento_id, categoria_id] AS VARCHAR[]) || [tipo_dato]
              FROM fact_datos_actividad
    UNION ALL SELECT 'staging', [CAST(anho AS VARCHAR), departamento, municipio, codigo_ipcc, tipo_dato_actividad]
              FROM raw_afolu_datos
), clashes AS (
    SELECT regla, list_count(parts) < len(parts) AS with_null, count(*) - 1 AS surplus
    FROM row_keys GROUP BY regla, parts HAVING count(*) > 1
)
SELECT regla, count(*) FILTER (NOT with_null) AS claves_repetidas,
       CAST(coalesce(sum(surplus) FILTER (NOT with_null), 0) AS BIGINT) AS filas_sobrantes,
       count(*) FILTER (with_null) AS claves_con_nulo,
       CAST(coalesce(sum(surplus) FILTER (with_null), 0) AS BIGINT) AS filas_con_nulo
FROM rules LEFT JOIN clashes USING (regla)
GROUP BY regla
