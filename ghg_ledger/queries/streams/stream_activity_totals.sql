WITH current_rows AS (
    SELECT * FROM raw_afolu_datos
    WHERE anho BETWEEN 1990 AND 2024 AND codigo_ipcc IS NOT NULL AND trim(departamento, ' ') != ''
      AND tipo_dato_actividad IN ('dato_actividad', 'emision')
    QUALIFY id = max(id) OVER (PARTITION BY anho, departamento, municipio, codigo_ipcc, tipo_dato_actividad)
)
SELECT anho, codigo_ipcc, tipo_dato_actividad, unidad_actividad, count(*) AS filas, sum(dato_actividad) AS total
FROM current_rows
GROUP BY ALL
