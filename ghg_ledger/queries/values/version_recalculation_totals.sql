WITH pair AS (
    SELECT active.version_id AS current_id, earlier.version_id AS earlier_id,
           greatest(active.anho_base_desde, earlier.anho_base_desde) AS first_year,
           least(active.anho_base_hasta, earlier.anho_base_hasta) AS last_year
    FROM (${active_version}) active JOIN dim_versiones earlier ON earlier.version_id < active.version_id
    ORDER BY earlier_id DESC LIMIT 1
), totals AS (
    SELECT sector, gas_codigo, anho, sum(valor_numerico) FILTER (version_id = earlier_id) AS total_anterior,
           sum(valor_numerico) FILTER (version_id = current_id) AS total_actual
    FROM (${reported_emissions}) JOIN pair ON version_id IN (earlier_id, current_id)
    WHERE anho BETWEEN first_year AND last_year
    GROUP BY ALL
)
SELECT *, total_actual - total_anterior AS diferencia,
       100 * CAST(diferencia AS DOUBLE) / nullif(abs(total_anterior), 0) AS diferencia_pct
FROM totals
