WITH checked AS (
    SELECT dato_actividad_id, version_id, anho, departamento_id, categoria_id, tipo_dato,
           CASE WHEN version_id NOT IN (SELECT version_id FROM dim_versiones) THEN 'version_id is not in dim_versiones'
                WHEN anho NOT BETWEEN 1990 AND 2024 THEN 'anho is not in dim_anhos'
                WHEN departamento_id NOT IN (SELECT departamento_id FROM dim_departamentos)
                    THEN 'departamento_id is not in dim_departamentos'
                WHEN categoria_id NOT IN (SELECT categoria_id FROM dim_categorias_ipcc)
                    THEN 'categoria_id is not in dim_categorias_ipcc'
                WHEN departamento_id IS NOT NULL AND dato_actividad_id > min(dato_actividad_id) OVER fact
                    THEN '(version_id, anho, departamento_id, categoria_id, tipo_dato) is not unique' END AS error
    FROM fact_datos_actividad
    WINDOW fact AS (PARTITION BY version_id, anho, departamento_id, categoria_id, tipo_dato)
)
SELECT * FROM checked WHERE error IS NOT NULL
