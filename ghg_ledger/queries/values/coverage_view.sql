WITH years AS (
    SELECT nombre_version, sector, anho, list(valor_tipo) AS types, max(cargado_en) AS loaded
    FROM fact_valores_etf JOIN dim_versiones USING (version_id) JOIN dim_variables_etf USING (variable_etf_id)
    WHERE anho BETWEEN 1990 AND 2024
    GROUP BY ALL
)
SELECT nombre_version, sector, min(anho) AS anho_desde, max(anho) AS anho_hasta, count(*) AS anhos_cubiertos,
       CAST(sum(len([t FOR t IN types IF t = 'numeric'])) AS BIGINT) AS valores_numericos,
       CAST(sum(len([t FOR t IN types IF t = 'NK'])) AS BIGINT) AS valores_nk,
       max(loaded) AS ultima_carga
FROM years
GROUP BY nombre_version, sector
