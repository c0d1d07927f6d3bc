SELECT sector, count(*) AS total_vars, count(codigo_ipcc) AS con_codigo_ipcc,
       count(*) FILTER (es_editable) AS editables, count(*) FILTER (es_calculada) AS calculadas,
       count(DISTINCT gas_codigo) AS gases_distintos
FROM dim_variables_etf
GROUP BY ALL
