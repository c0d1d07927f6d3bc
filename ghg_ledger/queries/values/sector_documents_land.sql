WITH documents AS (SELECT id, sector, archivo_origen, contenido FROM raw_sector_json),
years AS (SELECT id, min(anho) AS anho_desde, max(anho) AS anho_hasta FROM (${typed_elements}) GROUP BY id)
SELECT id, sector, archivo_origen, legible, anho_desde, anho_hasta,
       if(legible, body ->> '/version/metadata_ver', NULL) AS metadata_ver,
       if(legible, body ->> '/version/data_version', NULL) AS data_version,
       len(items) AS valores
FROM (${parsed_documents}) LEFT JOIN years USING (id)
