-- Works in quarters of the last decimal, where both medians are whole numbers.
WITH numbers AS (
    SELECT *, 4 * CAST(replace(CAST(valor_numerico AS VARCHAR), '.', '') AS HUGEINT) AS quarters
    FROM fact_valores_etf WHERE valor_tipo = 'numeric' AND valor_numerico IS NOT NULL
), medians AS (
    SELECT version_id, variable_etf_id, count(*) AS n, list(quarters ORDER BY quarters) AS sorted,
           (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) // 2 AS middle
    FROM numbers GROUP BY version_id, variable_etf_id HAVING n >= 5
), deviations AS (
    SELECT *, (distances[(n + 1) // 2] + distances[n // 2 + 1]) // 2 AS deviation
    FROM (SELECT *, list_sort([abs(q - middle) FOR q IN sorted]) AS distances FROM medians)
)
SELECT valor_etf_id, version_id, variable_etf_id, anho, valor_numerico, middle / 4e18 AS mediana,
       deviation / 4e18 AS desviacion
FROM numbers JOIN deviations USING (version_id, variable_etf_id)
WHERE deviation > 0 AND abs(quarters - middle) > 10 * deviation
