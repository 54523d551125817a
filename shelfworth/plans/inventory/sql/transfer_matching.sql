WITH legs AS (SELECT * FROM (${distinct_movements}) WHERE id_remito IS NOT NULL AND codigo_articulo IS NOT NULL),
sent AS (
    SELECT id_remito, codigo_articulo, min(sucursal) AS branch, min(fecha) AS day, coalesce(sum(quantity), 0) AS units
    FROM legs WHERE tipo_movimiento = 'ENVIO' GROUP BY ALL
),
received AS (
    SELECT id_remito, codigo_articulo, max(sucursal) AS branch, max(fecha) AS day, coalesce(sum(quantity), 0) AS units
    FROM legs WHERE tipo_movimiento = 'RECEPCION' GROUP BY ALL
)
SELECT id_remito, codigo_articulo, s.branch AS from_branch, r.branch AS to_branch, s.day AS sent_day, r.day AS received_day,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units_sent, CAST(coalesce(r.units, 0) AS BIGINT) AS units_received,
       CAST(r.day - s.day AS INTEGER) AS transit_days,
       CASE
           WHEN r.units IS NULL THEN 'not_received'
           WHEN s.units IS NULL THEN 'not_sent'
           WHEN s.units <> r.units THEN 'quantity_differs'
           ELSE 'matched'
       END AS status
FROM sent AS s
FULL JOIN received AS r USING (id_remito, codigo_articulo)
