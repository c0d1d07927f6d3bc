WITH spellings AS (
    SELECT departamento, lower(strip_accents(trim(departamento, ' '))) AS folded, count(*) AS filas
    FROM raw_afolu_datos GROUP BY ALL
), nearest AS (
    SELECT *, CAST(levenshtein(folded, lower(strip_accents(trim(nombre, ' ')))) AS INTEGER) AS distancia
    FROM spellings, dim_departamentos
    WHERE folded != ''
    QUALIFY row_number() OVER (PARTITION BY departamento ORDER BY distancia, departamento_id) = 1
)
SELECT departamento, filas, distancia, if(distancia <= 3, nombre, NULL) AS sugerido FROM nearest WHERE distancia > 0
