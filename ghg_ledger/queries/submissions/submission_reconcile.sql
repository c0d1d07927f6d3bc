WITH documents AS (SELECT json_id, version_id, contenido FROM json_generados),
facts AS (
    SELECT version_id, variable_uid AS canonical, anho, [valor_tipo, payload] AS stored
    FROM (${values_with_payload}) JOIN dim_variables_etf USING (variable_etf_id)
), compared AS (
    SELECT json_id, CASE WHEN stored IS NULL THEN 'absent' WHEN stored IS DISTINCT FROM content THEN 'other' ELSE 'same' END AS fact
    FROM (${typed_elements}) LEFT JOIN facts USING (version_id, canonical, anho)
)
SELECT json_id, count(fact) AS valores, count(*) FILTER (fact = 'same') AS iguales,
       count(*) FILTER (fact = 'other') AS distintos, count(*) FILTER (fact = 'absent') AS sin_hecho,
       iguales = valores AS vigente
FROM (${parsed_documents}) LEFT JOIN compared USING (json_id)
WHERE legible
GROUP BY json_id
