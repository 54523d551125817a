-- On each day with an entry for an item, the latest non-null value of every amount.
SELECT codigo, fecha_vigencia_desde AS fecha,
       last_value(costo IGNORE NULLS) OVER entries AS costo,
       last_value(precio_minorista IGNORE NULLS) OVER entries AS precio_minorista,
       last_value(precio_mayorista IGNORE NULLS) OVER entries AS precio_mayorista
FROM (${pricing_barcodes})
JOIN costos USING (barras)
WHERE fecha_vigencia_desde IS NOT NULL
WINDOW entries AS (PARTITION BY codigo ORDER BY fecha_vigencia_desde, id_costo_unificado)
QUALIFY id_costo_unificado = max(id_costo_unificado) OVER (PARTITION BY codigo, fecha_vigencia_desde)
