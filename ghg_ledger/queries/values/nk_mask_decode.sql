-- The numbers are the bit flags of the notation keys.
SELECT valor_etf_id, valor_nk,
       CASE WHEN valor_nk IS NOT NULL THEN concat_ws(',',
           if((valor_nk & (8 + 2048 + 131072)) != 0, 'C', NULL), if((valor_nk & 1024) != 0, 'IE', NULL),
           if((valor_nk & 32) != 0, 'NA', NULL), if((valor_nk & 512) != 0, 'NE', NULL),
           if((valor_nk & 256) != 0, 'NO', NULL)) END AS etiquetas,
       valor_nk - (valor_nk & (8 + 32 + 256 + 512 + 1024 + 2048 + 131072)) AS bits_desconocidos
FROM fact_valores_etf
WHERE valor_tipo = 'NK'
