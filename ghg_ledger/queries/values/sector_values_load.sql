WITH updates AS (SELECT *, 'json_software' AS origen FROM (${latest_elements}))
SELECT * FROM (${upserted_values})
