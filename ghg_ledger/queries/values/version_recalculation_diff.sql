WITH pair AS (
    SELECT active.version_id AS current_id, max(earlier.version_id) AS earlier_id
    FROM (${active_version}) active JOIN dim_versiones earlier ON earlier.version_id < active.version_id
    GROUP BY ALL
), facts AS (
    SELECT *, if(valor_tipo = 'numeric', valor_numerico, NULL) AS amount FROM (${values_with_payload})
)
SELECT variable_etf_id, anho,
       CASE WHEN e.valor_etf_id IS NULL THEN 'added' WHEN c.valor_etf_id IS NULL THEN 'removed'
            WHEN e.valor_tipo != c.valor_tipo THEN 'retyped' ELSE 'changed' END AS cambio,
       e.valor_tipo AS tipo_anterior, c.valor_tipo AS tipo_actual, e.amount AS valor_anterior, c.amount AS valor_actual,
       c.amount - e.amount AS diferencia,
       100 * CAST(c.amount - e.amount AS DOUBLE) / nullif(abs(e.amount), 0) AS diferencia_pct
FROM (SELECT * FROM facts JOIN pair ON version_id = earlier_id) e
FULL JOIN (SELECT * FROM facts JOIN pair ON version_id = current_id) c USING (variable_etf_id, anho)
WHERE e.valor_tipo IS DISTINCT FROM c.valor_tipo OR e.payload IS DISTINCT FROM c.payload
