WITH traces AS (
    SELECT id_lote_carga, id, archivo_origen, cargado_en FROM raw_afolu_datos
    UNION ALL BY NAME
    SELECT id_lote_carga, version_id FROM fact_datos_actividad
)
SELECT id_lote_carga, count(id) AS filas_staging, count(DISTINCT archivo_origen) AS archivos,
       min(cargado_en) AS primera_carga, count(version_id) AS hechos, count(DISTINCT version_id) AS versiones,
       CASE WHEN hechos = 0 THEN 'staged_only' WHEN filas_staging = 0 THEN 'facts_only' ELSE 'traced' END AS estado
FROM traces
WHERE id_lote_carga IS NOT NULL
GROUP BY id_lote_carga
