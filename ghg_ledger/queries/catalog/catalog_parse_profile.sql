SELECT coalesce(sector, 'total') AS sector, count(*) AS filas, count(codigo_ipcc) AS con_codigo_ipcc,
       count(*) - count(codigo_ipcc) AS sin_codigo_ipcc, count(*) FILTER (es_editable) AS editables,
       count(*) FILTER (es_calculada) AS calculadas, count(*) FILTER (medida_fallback) AS con_fallback
FROM (${catalog_parse_variables})
GROUP BY ROLLUP (sector)
