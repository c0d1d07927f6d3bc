SELECT codigo_ipcc, path[1] AS ancestro, CAST(len(path) - 1 AS INTEGER) AS distancia, array_to_string(path, '>') AS camino
FROM (${category_walks})
WHERE len(path) <= 4
