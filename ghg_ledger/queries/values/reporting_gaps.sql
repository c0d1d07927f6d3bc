WITH expected AS (
    SELECT *, unnest(range(first_year, last_year + 1)) AS anho
    FROM (SELECT DISTINCT version_id, variable_etf_id, anho_base_desde AS first_year, anho_base_hasta AS last_year
          FROM fact_valores_etf JOIN (${active_version}) USING (version_id))
), missing AS (
    SELECT *, anho - row_number() OVER (PARTITION BY variable_etf_id ORDER BY anho) AS stretch
    FROM expected
    ANTI JOIN (SELECT * FROM (${values_with_payload}) WHERE payload IS NOT NULL) USING (version_id, variable_etf_id, anho)
)
SELECT variable_etf_id, CAST(min(anho) AS INTEGER) AS anho_desde, CAST(max(anho) AS INTEGER) AS anho_hasta,
       CAST(count(*) AS INTEGER) AS anhos,
       CASE WHEN count(*) = last_year - first_year + 1 THEN 'all' WHEN min(anho) = first_year THEN 'start'
            WHEN max(anho) = last_year THEN 'end' ELSE 'interior' END AS posicion
FROM missing
GROUP BY variable_etf_id, first_year, last_year, stretch
