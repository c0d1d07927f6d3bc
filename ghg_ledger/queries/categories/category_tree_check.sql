SELECT codigo_ipcc,
       CASE WHEN codigo_padre IS NULL THEN if(len(path) = nivel, 'ok', 'wrong_level')
            ELSE if(list_contains(path, codigo_padre), 'cycle', 'orphan') END AS estado,
       if(codigo_padre IS NULL, path[1], NULL) AS raiz,
       if(codigo_padre IS NULL, CAST(len(path) AS INTEGER), NULL) AS profundidad
FROM (${category_walks})
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY codigo_ipcc)
