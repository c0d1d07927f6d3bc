WITH gaps AS (
    SELECT version_id, anho, sector, sum(abs(suma_departamental - total_nacional)) AS gap,
           nullif(sum(abs(total_nacional)), 0) AS area
    FROM (${quality_area_consistency}) JOIN dim_categorias_ipcc USING (categoria_id)
    GROUP BY ALL
)
SELECT 'pct_valores_nulos' AS indicador, version_id, anho, sector, 'completitud' AS dimension_calidad,
       pct_valores_nulos AS valor_obtenido, CAST(5 AS DOUBLE) AS umbral_aceptable, 20 * nulos <= valores AS aprobado
FROM (${quality_completeness})
UNION ALL
SELECT 'sum_ha_vs_total', version_id, anho, sector, 'consistencia', CAST(gap AS DOUBLE) / area, 0.05, 20 * gap <= area
FROM gaps
