SELECT json_id, version_id, sector, sha256(contenido) AS checksum_sha256, lag(json_id) OVER history AS json_id_anterior,
       CASE lag(contenido) OVER history = contenido WHEN true THEN 'unchanged' WHEN false THEN 'changed' ELSE 'first' END AS cambio
FROM json_generados
WINDOW history AS (PARTITION BY version_id, sector ORDER BY generado_en NULLS FIRST, json_id)
