-- The entry that closes each barcode's day.
SELECT *
FROM (${price_history})
WHERE barras IS NOT NULL AND fecha_vigencia_desde IS NOT NULL
QUALIFY id_costo_unificado = max(id_costo_unificado) OVER (PARTITION BY barras, fecha_vigencia_desde)
