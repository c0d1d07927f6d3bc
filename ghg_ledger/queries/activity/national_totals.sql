WITH figures AS (
    SELECT version_id, anho, categoria_id, tipo_dato, unidad,
           last(valor ORDER BY dato_actividad_id) FILTER (departamento_id IS NULL AND valor IS NOT NULL) AS stated,
           sum(valor) FILTER (departamento_id IS NOT NULL) AS summed,
           count(valor) FILTER (departamento_id IS NOT NULL) AS departamentos
    FROM fact_datos_actividad GROUP BY ALL
), chosen AS (
    SELECT *, CASE WHEN stated IS NOT NULL THEN 'national'
                   WHEN tipo_dato != 'factor_emision' AND departamentos > 0 THEN 'summed' ELSE 'none' END AS metodo
    FROM figures
)
SELECT version_id, anho, categoria_id, tipo_dato, unidad,
       CASE metodo WHEN 'national' THEN stated WHEN 'summed' THEN summed END AS valor, metodo, departamentos
FROM chosen
