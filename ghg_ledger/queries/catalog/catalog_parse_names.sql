-- "gases" holds the gas labels with their codes, and "keywords" the measure keywords of the record's sector.
WITH split AS (
    SELECT registro_id, sector, regexp_extract_all(coalesce(name, ''), '\[([^\]]+)\]', 1) AS tokens,
           MAP {'CO₂': 'CO2', 'CH₄': 'CH4', 'N₂O': 'N2O', 'Aggregate GHGs': 'GHG_AGG', 'HFCs': 'HFC',
                'PFCs': 'PFC', 'SF₆': 'SF6', 'NF₃': 'NF3', 'no gas': NULL} AS gases,
           ['Activity Data', 'Amount applied', 'Annual change in stock', 'Area', 'Area burned', 'Biomass burned',
            'Carbon stock change', 'Emission factor information', 'Emissions', 'Gains', 'Harvested area',
            'Implied emission factor', 'Indirect emissions', 'Losses', 'Nitrogen input', 'Population', 'Production',
            'Source emissions', 'Total area', 'Total Emissions', 'Total N excreted']
           || CASE WHEN sector IN ('agriculture', 'lulucf') THEN [
                  'Annual domestic harvest',
                  'Annual exports of wood, and paper products + wood fuel, pulp, recovered paper, roundwood/chips',
                  'Annual imports of wood, and paper products + wood fuel, pulp, recovered paper, roundwood/chips',
                  'Net CO2 emissions/ removals from HWP in use']
              ELSE [] END AS keywords
    FROM (${record_sectors})
), matched AS (
    SELECT *, [token FOR token IN tokens IF list_contains(keywords, token)][1] AS keyword FROM split
)
SELECT registro_id,
       nullif(regexp_extract(tokens[1], '^[0-9]+(\([A-Z]+\))?\.?[A-Z]?[0-9]*(\.[0-9]+)*(\.[a-z]){0,3}'), '') AS codigo_ipcc,
       coalesce(keyword, tokens[3], tokens[1], 'Sin clasificar') AS medida,
       keyword IS NULL AND tokens[3] IS NULL AS medida_fallback,
       gases[[token FOR token IN tokens IF map_contains(gases, token)][1]] AS gas_codigo,
       tokens[-2] AS parametro,
       tokens[-1] AS unidad
FROM matched
