WITH documents AS (SELECT json_id, version_id, sector, generado_en, contenido FROM json_generados),
pairs AS (
    SELECT json_id,
           lag(json_id) OVER (PARTITION BY version_id, sector ORDER BY generado_en NULLS FIRST, json_id) AS json_id_anterior
    FROM (${parsed_documents}) WHERE legible QUALIFY json_id_anterior IS NOT NULL
), elements AS (
    SELECT json_id AS owner, written, anho, content FROM (${typed_elements})
    WHERE written IS NOT NULL AND anho IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY json_id, written, anho)
), compared AS (
    SELECT json_id, CASE WHEN earlier.owner IS NULL THEN 'added' WHEN later.owner IS NULL THEN 'dropped'
                         WHEN earlier.content IS DISTINCT FROM later.content THEN 'changed' ELSE 'kept' END AS change
    FROM (SELECT * FROM pairs JOIN elements ON owner = json_id) later
    FULL JOIN (SELECT * FROM pairs JOIN elements ON owner = json_id_anterior) earlier USING (json_id, written, anho)
)
SELECT json_id, json_id_anterior, count(*) FILTER (change = 'added') AS agregados,
       count(*) FILTER (change = 'dropped') AS quitados, count(*) FILTER (change = 'changed') AS cambiados,
       count(*) FILTER (change = 'kept') AS iguales
FROM pairs LEFT JOIN compared USING (json_id)
GROUP BY ALL
