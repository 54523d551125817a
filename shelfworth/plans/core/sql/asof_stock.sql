WITH stock AS (${stock_snapshots}),
latest AS (
    SELECT s.codigo, d.fecha, max(s.fecha_stock) AS fecha_stock
    FROM stock AS s
    JOIN (${quarter_days}) AS d ON s.fecha_stock < d.fecha
    WHERE s.codigo IN (SELECT codigo FROM (${active_items}))
    GROUP BY ALL
)
SELECT codigo, fecha, fecha_stock, existencia FROM latest JOIN stock USING (codigo, fecha_stock)
