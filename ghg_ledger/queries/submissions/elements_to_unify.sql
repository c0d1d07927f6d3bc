WITH offered AS (
    SELECT 'delivered ' || id AS document, contenido FROM raw_sector_json WHERE sector IN ('energy', 'ippu', 'waste')
    UNION ALL
    SELECT 'built ' || json_id, contenido FROM json_generados SEMI JOIN (${active_version}) USING (version_id)
    WHERE sector = 'afolu' AND estado != 'con_errores'
), documents AS (
    SELECT * FROM offered WHERE (TRY_CAST(contenido AS JSON) ->> '/version/metadata_ver') = '1.30.4'
)
SELECT *, canonical AS variable_uid FROM (${typed_elements})
WHERE canonical IS NOT NULL AND anho BETWEEN 1990 AND 2024 AND valor_tipo IN ('numeric', 'NK', 'dropdown')
