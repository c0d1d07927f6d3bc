-- Works in units of the last decimal, so that only the final division rounds.
WITH points AS (
    SELECT variable_etf_id, anho_base_hasta, anho - anho_base_hasta AS x,
           CAST(replace(CAST(valor_numerico AS VARCHAR), '.', '') AS HUGEINT) AS y
    FROM fact_valores_etf JOIN (${active_version}) USING (version_id)
    WHERE valor_tipo = 'numeric' AND valor_numerico IS NOT NULL AND anho BETWEEN anho_base_hasta - 9 AND anho_base_hasta
), lines AS (
    SELECT variable_etf_id, anho_base_hasta, count(*) AS puntos, sum(x) AS sum_x, sum(y) AS sum_y,
           count(*) * sum(x * y) - sum(x) * sum(y) AS rise, count(*) * sum(x * x) - sum(x) * sum(x) AS run,
           unnest(range(1, 2025 - anho_base_hasta)) AS ahead
    FROM points
    GROUP BY variable_etf_id, anho_base_hasta
    HAVING count(*) >= 5
)
SELECT variable_etf_id, CAST(anho_base_hasta + ahead AS INTEGER) AS anho, puntos,
       (sum_y * run + rise * (puntos * ahead - sum_x)) / (puntos * run * 1e18) AS valor_estimado
FROM lines
WHERE run > 0
