-- Parses the outer relation "documents". A number under "value" is first wrapped as text, to keep its digits.
SELECT *,
       coalesce(json_type(body, '/data/values') = 'ARRAY', false) AS legible,
       if(legible, json_extract(body, '$$.data.values[*]'), NULL) AS items
FROM (
    SELECT *, TRY_CAST(regexp_replace(contenido, '"value"\s*:\s*(-?[0-9][0-9.eE+-]*)', '"value":0,"digits":"\1"', 'g') AS JSON) AS body
    FROM documents
)
