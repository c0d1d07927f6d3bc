SELECT variable_uid, codigo_ipcc, sector, medida, gas_codigo, unidad, es_editable
FROM dim_variables_etf
WHERE medida = 'Emissions' AND gas_codigo IS NOT NULL
  -- The twelve key land-sector categories.
  AND codigo_ipcc IN ('3.A.1.a', '3.A.1.b', '3.B.1', '3.C.7', '3.D.1.a', '4.A.1', '4.A.2', '4.B', '4.C', '4.D', '4.E', '4.F')
QUALIFY row_number() OVER (ORDER BY codigo_ipcc, gas_codigo, variable_uid) <= 25
