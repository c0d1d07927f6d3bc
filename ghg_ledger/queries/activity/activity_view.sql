SELECT dato_actividad_id, nombre_version, anho - 1989 AS anho_id, anho,
       (SELECT nombre FROM dim_departamentos WHERE departamento_id = fact.departamento_id) AS departamento,
       codigo_ipcc, nombre_es AS categoria, sector, tipo_dato, valor, unidad, tier, fuente
FROM fact_datos_actividad fact JOIN dim_versiones USING (version_id) JOIN dim_categorias_ipcc USING (categoria_id)
WHERE anho BETWEEN 1990 AND 2024
