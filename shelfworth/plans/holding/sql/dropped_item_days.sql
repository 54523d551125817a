WITH moves AS (SELECT DISTINCT codigo_articulo AS codigo, fecha FROM movimientos WHERE sucursal = '01'),
stock AS (${stock_snapshots}),
days AS (
    SELECT DISTINCT s.*, m.codigo IS NOT NULL AS moved
    FROM (${calendar_spine}) AS s
    LEFT JOIN moves AS m ON m.codigo = s.codigo AND m.fecha = s.fecha
)
SELECT *
FROM (
    SELECT codigo, barras, fecha,
           CASE
               WHEN barras IS NULL THEN 'no_barcode'
               WHEN NOT EXISTS (SELECT 1 FROM costos AS c WHERE c.barras = d.barras AND c.fecha_vigencia_desde <= d.fecha)
                   THEN 'no_price'
               WHEN NOT moved
                   AND EXISTS (SELECT 1 FROM costos AS c WHERE c.barras = d.barras AND c.fecha_vigencia_desde = d.fecha)
                   AND EXISTS (SELECT 1 FROM days AS o WHERE o.barras = d.barras AND o.fecha = d.fecha AND o.moved)
                   THEN 'shared_barcode'
               WHEN moved AND NOT EXISTS (SELECT 1 FROM stock AS s WHERE s.codigo = d.codigo AND s.fecha_stock = d.fecha)
                   THEN 'no_same_day_stock'
               WHEN NOT moved AND NOT EXISTS (SELECT 1 FROM stock AS s WHERE s.codigo = d.codigo AND s.fecha_stock < d.fecha)
                   THEN 'no_earlier_stock'
           END AS reason
    FROM days AS d
)
WHERE reason IS NOT NULL
