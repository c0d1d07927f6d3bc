SELECT codigo_ipcc, medida, gas_codigo, count(*) AS variables, count(*) FILTER (es_editable) AS editables,
       count(DISTINCT unidad) AS unidades, min(variable_uid) AS primer_uid
FROM dim_variables_etf
WHERE codigo_ipcc IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
