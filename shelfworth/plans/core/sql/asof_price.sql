WITH latest AS (
    SELECT c.barras, d.fecha, max(c.fecha_vigencia_desde) AS fecha_vigencia_desde
    FROM costos AS c
    JOIN (${quarter_days}) AS d ON c.fecha_vigencia_desde < d.fecha
    WHERE c.barras IN (SELECT barras FROM (${active_items}))
    GROUP BY ALL
)
SELECT barras, fecha, id_costo_unificado, fecha_vigencia_desde, costo, precio_minorista, precio_mayorista
FROM latest
JOIN costos USING (barras, fecha_vigencia_desde)
