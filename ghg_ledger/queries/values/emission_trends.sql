WITH totals AS (
    SELECT nombre_version, sector, gas_codigo, anho, sum(valor_numerico) AS total_kt, count(*) AS valores
    FROM (${reported_emissions}) JOIN dim_versiones USING (version_id)
    GROUP BY ALL
)
SELECT t.*,
       100 * CAST(t.total_kt - p.total_kt AS DOUBLE) / nullif(abs(p.total_kt), 0) AS cambio_anual_pct,
       100 * CAST(t.total_kt - b.total_kt AS DOUBLE) / nullif(abs(b.total_kt), 0) AS cambio_1990_pct
FROM totals t
LEFT JOIN (SELECT * REPLACE (anho + 1 AS anho) FROM totals) p USING (nombre_version, sector, gas_codigo, anho)
LEFT JOIN (SELECT * EXCLUDE (anho) FROM totals WHERE anho = 1990) b USING (nombre_version, sector, gas_codigo)
