WITH points AS (
    SELECT *, dense_rank() OVER (ORDER BY version_id, departamento_id, categoria_id, tipo_dato, unidad) AS series
    FROM fact_datos_actividad
    WHERE valor IS NOT NULL AND anho BETWEEN 1990 AND 2024
    QUALIFY dato_actividad_id = max(dato_actividad_id) OVER (
        PARTITION BY version_id, departamento_id, categoria_id, tipo_dato, unidad, anho)
), years AS (
    SELECT series, CAST(unnest(range(min(anho), max(anho) + 1)) AS INTEGER) AS anho FROM points GROUP BY series
)
SELECT b.version_id, b.departamento_id, b.categoria_id, b.tipo_dato, b.unidad, y.anho,
       if(b.anho = y.anho, CAST(b.valor AS DOUBLE),
          (CAST(b.valor AS DOUBLE) * (a.anho - y.anho) + CAST(a.valor AS DOUBLE) * (y.anho - b.anho)) / (a.anho - b.anho)) AS valor,
       if(b.anho = y.anho, b.metodo_empalme, 'interpolacion') AS metodo_empalme, b.anho != y.anho AS rellenado
FROM years y
ASOF JOIN points b ON y.series = b.series AND y.anho >= b.anho
ASOF JOIN points a ON y.series = a.series AND y.anho <= a.anho
