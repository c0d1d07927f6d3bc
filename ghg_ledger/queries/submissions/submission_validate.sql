WITH documents AS (SELECT json_id, anho_desde, anho_hasta, contenido FROM json_generados),
faults AS (
    SELECT json_id, variable_uid IS NULL AS stranger, anho IS NULL OR anho NOT BETWEEN anho_desde AND anho_hasta AS outside,
           canonical IS NOT NULL AND anho IS NOT NULL AND pos > min(pos) OVER (PARTITION BY json_id, canonical, anho) AS again,
           valor_tipo = 'NK' AND NOT nke_permitido AS forbidden_key, NOT es_editable AS locked
    FROM (${typed_elements}) LEFT JOIN dim_variables_etf ON variable_uid = canonical
)
SELECT json_id, legible, count(*) FILTER (stranger) AS sin_variable, count(*) FILTER (outside) AS fuera_de_rango,
       count(*) FILTER (again) AS repetidos, count(*) FILTER (forbidden_key) AS nk_no_permitidos,
       count(*) FILTER (locked) AS no_editables,
       legible AND count(*) FILTER (stranger OR outside OR again OR forbidden_key OR locked) = 0 AS valido
FROM (${parsed_documents}) LEFT JOIN faults USING (json_id)
GROUP BY json_id, legible
