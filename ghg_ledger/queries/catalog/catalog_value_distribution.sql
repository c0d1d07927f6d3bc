WITH valid AS (${valid_variables})
SELECT 'sector' AS columna, sector AS valor, count(*) AS filas FROM valid GROUP BY sector
UNION ALL
SELECT 'gas_codigo', gas_codigo, count(*) FROM valid GROUP BY gas_codigo
