WITH documents AS (SELECT id AS doc_id, contenido FROM raw_sector_json)
SELECT elements.*, variable_etf_id,
       CASE WHEN canonical IS NULL THEN 'invalid_uid'
            WHEN variable_etf_id IS NULL THEN 'unknown_variable'
            WHEN coalesce(anho, 0) NOT BETWEEN 1990 AND 2024 THEN 'bad_year'
            WHEN coalesce(valor_tipo, '') NOT IN ('numeric', 'NK', 'dropdown') THEN 'bad_type'
            WHEN has_value AND content[2] IS NULL THEN 'bad_value' END AS motivo
FROM (${typed_elements}) elements LEFT JOIN dim_variables_etf ON variable_uid = canonical
