WITH areas AS (
    SELECT * FROM fact_datos_actividad WHERE tipo_dato = 'dato_actividad' AND unidad = 'ha' AND valor IS NOT NULL
), departments AS (
    SELECT version_id, anho, categoria_id, sum(valor) AS suma_departamental
    FROM areas WHERE departamento_id IS NOT NULL GROUP BY ALL
), country AS (
    SELECT version_id, anho, categoria_id, arg_max(valor, dato_actividad_id) AS total_nacional
    FROM areas WHERE departamento_id IS NULL GROUP BY ALL
)
SELECT *, CAST(abs(suma_departamental - total_nacional) AS DOUBLE) / nullif(abs(total_nacional), 0) AS sum_ha_vs_total
FROM departments JOIN country USING (version_id, anho, categoria_id)
