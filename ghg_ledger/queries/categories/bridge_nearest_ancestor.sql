WITH categories AS (
    SELECT codigo_ipcc, if(sector = 'Agricultura', 'CH4', 'CO2') AS gas_codigo FROM dim_categorias_ipcc
), nearest AS (
    SELECT c.codigo_ipcc, ancestro, distancia, list(variable_uid) AS uids
    FROM categories c
    JOIN (${category_tree_closure}) USING (codigo_ipcc)
    JOIN dim_variables_etf v ON v.codigo_ipcc = ancestro AND v.gas_codigo = c.gas_codigo AND medida = 'Emissions'
    GROUP BY c.codigo_ipcc, ancestro, distancia
    QUALIFY distancia = min(distancia) OVER (PARTITION BY c.codigo_ipcc)
)
SELECT codigo_ipcc, gas_codigo, ancestro AS codigo_reporte, distancia, coalesce(len(uids), 0) AS candidatos,
       if(len(uids) = 1, uids[1], NULL) AS variable_uid
FROM categories LEFT JOIN nearest USING (codigo_ipcc)
