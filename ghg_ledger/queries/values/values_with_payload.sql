SELECT *,
       CASE valor_tipo WHEN 'numeric' THEN CAST(valor_numerico AS VARCHAR)
                       WHEN 'NK' THEN CAST(valor_nk AS VARCHAR)
                       WHEN 'dropdown' THEN valor_dropdown END AS payload
FROM fact_valores_etf
