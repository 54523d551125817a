-- The last positive cost of each barcode's day, with the one before it.
SELECT *, lag(costo) OVER days AS old_cost, lag(fecha_vigencia_desde) OVER days AS previous_day
FROM (
    SELECT *
    FROM (${price_history})
    WHERE barras IS NOT NULL AND fecha_vigencia_desde IS NOT NULL AND costo > 0
    QUALIFY id_costo_unificado = max(id_costo_unificado) OVER (PARTITION BY barras, fecha_vigencia_desde)
)
WINDOW days AS (PARTITION BY barras ORDER BY fecha_vigencia_desde)
