WITH loaded AS (
    SELECT anho, departamento_id, categoria_id, tipo_dato, if(tipo_dato = 'factor_emision', min(valor), sum(valor)) AS valor,
           min(unidad) AS unidad, last(tier ORDER BY id) AS tier, last(id_lote_carga ORDER BY id) AS id_lote_carga
    FROM (${screened_activity_rows}), (${active_version})
    WHERE motivo IS NULL
    GROUP BY anho, departamento_id, categoria_id, tipo_dato
), candidates AS (
    SELECT * FROM fact_datos_actividad SEMI JOIN (${active_version}) USING (version_id)
    UNION ALL BY NAME
    SELECT * FROM loaded
), winners AS (
    SELECT *, max(dato_actividad_id) OVER fact AS stored_id
    FROM candidates
    WINDOW fact AS (PARTITION BY anho, departamento_id, categoria_id, tipo_dato)
    QUALIFY row_number() OVER (fact ORDER BY dato_actividad_id DESC NULLS FIRST) = 1
)
SELECT anho, departamento_id, categoria_id, tipo_dato,
       coalesce(stored_id, (SELECT coalesce(max(dato_actividad_id), 0) FROM fact_datos_actividad) + row_number() OVER (
           PARTITION BY stored_id IS NULL ORDER BY anho, departamento_id NULLS FIRST, categoria_id, tipo_dato
       )) AS dato_actividad_id,
       valor, unidad, tier, id_lote_carga
FROM winners
