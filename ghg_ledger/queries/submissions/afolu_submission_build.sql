SELECT variable_uid, anho, 'numeric' AS valor_tipo, valor AS valor_numerico
FROM (${bridge_to_variable})
WHERE estado = 'matched' AND valor IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY variable_uid, anho) = 1
