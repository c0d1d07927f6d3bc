WITH totals AS (
    SELECT gas_codigo, sector, codigo_ipcc, sum(valor_numerico) AS total_kt
    FROM (${reported_emissions}) JOIN (${active_version}) USING (version_id)
    WHERE anho = anho_base_hasta
    GROUP BY ALL
    HAVING total_kt != 0
), ranked AS (
    SELECT *, sum(abs(total_kt)) OVER gas AS overall,
           sum(abs(total_kt)) OVER (gas ORDER BY abs(total_kt) DESC, sector, codigo_ipcc NULLS FIRST) AS reached
    FROM totals
    WINDOW gas AS (PARTITION BY gas_codigo)
)
SELECT gas_codigo, sector, codigo_ipcc, total_kt, abs(total_kt) / overall AS nivel, reached / overall AS nivel_acumulado,
       20 * (reached - abs(total_kt)) < 19 * overall AS es_clave
FROM ranked
