-- The elements of the outer relation "documents", with its columns and their canonical uid.
WITH listed AS (
    SELECT * EXCLUDE (contenido, body, items), unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (${parsed_documents})
), typed AS (
    SELECT * EXCLUDE (item, place), CAST(place - 1 AS INTEGER) AS pos,
           if(json_type(item, '/variable_uid') = 'VARCHAR', item ->> '/variable_uid', NULL) AS written,
           if(json_type(item, '/year') LIKE '%BIGINT', TRY_CAST(item ->> '/year' AS INTEGER), NULL) AS anho,
           if(json_type(item, '/type') = 'VARCHAR', item ->> '/type', NULL) AS valor_tipo,
           if(valor_tipo = 'numeric', TRY_CAST(item ->> '/digits' AS DECIMAL(38, 18)), NULL) AS valor_numerico,
           if(valor_tipo = 'NK' AND regexp_full_match(item ->> '/digits', '-?[0-9]+'),
              TRY_CAST(item ->> '/digits' AS INTEGER), NULL) AS valor_nk,
           if(valor_tipo = 'dropdown' AND json_type(item, '/value') = 'VARCHAR', item ->> '/value', NULL) AS valor_dropdown,
           if(json_type(item, '/description') = 'VARCHAR', item ->> '/description', NULL) AS descripcion,
           coalesce(json_type(item, '/value'), 'NULL') != 'NULL' AS has_value
    FROM listed
)
SELECT *, [valor_tipo, coalesce(CAST(valor_numerico AS VARCHAR), CAST(valor_nk AS VARCHAR), valor_dropdown)] AS content
FROM typed, LATERAL (${canonical_uid})
