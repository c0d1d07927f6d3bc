WITH figures AS (
    SELECT version_id, anho, if(sector IN ('agriculture', 'lulucf'), 'afolu', sector) AS sector, cargado_en,
           if(valor_tipo = 'numeric' AND valor_numerico IS NOT NULL,
              valor_etf_id IN (SELECT valor_etf_id FROM (${series_outliers})), NULL) AS outlying
    FROM fact_valores_etf JOIN dim_variables_etf USING (variable_etf_id) SEMI JOIN dim_versiones USING (version_id)
    UNION ALL
    SELECT version_id, anho, 'afolu', cargado_en, NULL FROM fact_datos_actividad SEMI JOIN dim_versiones USING (version_id)
), builds AS (
    SELECT version_id, sector, max(ejecutado_en) AS built_at FROM log_etapas
    WHERE etapa = 'generate_json' AND resultado IN ('ok', 'warning') GROUP BY ALL
), counted AS (
    SELECT 'pct_valores_atipicos' AS indicador, version_id, anho, sector, 'exactitud' AS dimension_calidad,
           count(*) AS evaluados, count(*) FILTER (outlying) AS afectados, 1 AS threshold
    FROM figures WHERE outlying IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'pct_carga_tardia', version_id, anho, sector, 'actualidad', count(*),
           if(built_at IS NULL, NULL, count(*) FILTER (cargado_en > built_at)), 0
    FROM figures LEFT JOIN builds USING (version_id, sector) WHERE cargado_en IS NOT NULL
    GROUP BY version_id, anho, sector, built_at
)
SELECT * EXCLUDE (threshold), 100 * afectados / evaluados AS valor_obtenido, CAST(threshold AS DOUBLE) AS umbral_aceptable,
       100 * afectados <= threshold * evaluados AS aprobado
FROM counted
