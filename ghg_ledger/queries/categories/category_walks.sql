-- Every stretch of every walk towards the root, until it ends or would repeat a category.
WITH RECURSIVE walks AS (
    SELECT codigo_ipcc, nivel, [codigo_ipcc] AS path, codigo_padre FROM dim_categorias_ipcc
    UNION ALL
    SELECT walks.codigo_ipcc, walks.nivel, [parent.codigo_ipcc] || path, parent.codigo_padre
    FROM walks JOIN dim_categorias_ipcc parent ON parent.codigo_ipcc = walks.codigo_padre
    WHERE NOT list_contains(path, parent.codigo_ipcc)
)
SELECT * FROM walks
