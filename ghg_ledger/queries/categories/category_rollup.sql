SELECT version_id, anho, ancestro AS codigo_ipcc, tipo_dato, unidad, sum(valor) AS total,
       count(DISTINCT categoria_id) AS categorias, max(valor) FILTER (distancia = 0) AS valor_propio
FROM (${national_totals})
JOIN dim_categorias_ipcc USING (categoria_id)
JOIN (${category_tree_closure}) USING (codigo_ipcc)
WHERE valor IS NOT NULL AND tipo_dato != 'factor_emision'
GROUP BY version_id, anho, ancestro, tipo_dato, unidad
