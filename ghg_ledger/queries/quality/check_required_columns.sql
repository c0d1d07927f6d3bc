SELECT id, 'anho' AS columna, archivo_origen FROM raw_afolu_datos WHERE anho IS NULL
UNION ALL SELECT id, 'codigo_ipcc', archivo_origen FROM raw_afolu_datos WHERE codigo_ipcc IS NULL
UNION ALL SELECT id, 'tipo_dato_actividad', archivo_origen FROM raw_afolu_datos WHERE tipo_dato_actividad IS NULL
UNION ALL SELECT id, 'unidad_actividad', archivo_origen FROM raw_afolu_datos WHERE unidad_actividad IS NULL
