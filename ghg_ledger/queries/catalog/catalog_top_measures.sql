SELECT medida, count(*) AS filas, CAST(row_number() OVER (ORDER BY count(*) DESC, medida) AS INTEGER) AS puesto
FROM (${valid_variables})
GROUP BY medida
QUALIFY puesto <= 10
