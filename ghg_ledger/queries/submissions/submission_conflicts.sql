SELECT variable_uid, anho, count(*) AS elementos, count(DISTINCT content) AS variantes,
       count(DISTINCT document) AS documentos, min(valor_numerico) AS minimo, max(valor_numerico) AS maximo
FROM (${elements_to_unify})
GROUP BY ALL
HAVING variantes > 1
