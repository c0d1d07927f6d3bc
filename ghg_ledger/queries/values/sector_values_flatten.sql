WITH documents AS (SELECT id AS doc_id, contenido FROM raw_sector_json)
SELECT doc_id, pos, written AS variable_uid, anho, valor_tipo, valor_numerico, valor_nk, valor_dropdown, descripcion
FROM (${typed_elements})
