-- The holding rows of every run in runs(run, sucursal, first_day, last_day), worked out day by day
-- from the entries in prices.
WITH calendar AS (
    SELECT r.run, r.sucursal, a.codigo, a.barras, CAST(d.day AS DATE) AS fecha
    FROM runs AS r, generate_series(r.first_day, r.last_day, INTERVAL 1 DAY) AS d(day), (${active_items}) AS a
),
moves AS (
    SELECT m.sucursal, a.codigo, a.barras, m.fecha, CAST(sum(m.units) AS BIGINT) AS units
    FROM (${signed_movements}) AS m
    JOIN (${active_items}) AS a ON a.codigo = m.codigo
    GROUP BY ALL
),
price_days AS (SELECT DISTINCT barras, fecha_vigencia_desde AS price_day FROM costos WHERE fecha_vigencia_desde IS NOT NULL),
stock_days AS (SELECT DISTINCT sucursal, codigo, fecha_stock AS stock_day FROM existencias),
days AS (
    SELECT c.*, m.codigo IS NOT NULL AS moved, m.units, p.price_day,
           CASE WHEN moved THEN c.fecha ELSE s.stock_day END AS stock_day,
           CASE WHEN moved AND price_day = c.fecha THEN 1 WHEN moved THEN 2 WHEN price_day = c.fecha THEN 3 ELSE 4 END AS day_case
    FROM calendar AS c
    ASOF JOIN price_days AS p ON p.barras = c.barras AND p.price_day <= c.fecha
    ASOF LEFT JOIN stock_days AS s ON s.sucursal = c.sucursal AND s.codigo = c.codigo AND s.stock_day < c.fecha
    LEFT JOIN moves AS m ON m.sucursal = c.sucursal AND m.codigo = c.codigo AND m.barras = c.barras AND m.fecha = c.fecha
),
combined AS (
    SELECT d.run, d.sucursal, d.codigo, d.barras, d.fecha AS fecha_stock, d.day_case,
           CASE WHEN d.moved THEN d.units ELSE 0 END AS movimientos_agrupados,
           CAST(s.existencia AS BIGINT) AS total_unidades,
           p.costo AS costo_unitario, p.costo_anterior,
           p.precio_mayorista AS precio_actual_mayorista, p.precio_minorista AS precio_actual_minorista
    FROM days AS d
    JOIN existencias AS s ON s.sucursal = d.sucursal AND s.codigo = d.codigo AND s.fecha_stock = d.stock_day
    JOIN (SELECT *, max(id_costo_unificado) OVER (PARTITION BY barras, fecha_vigencia_desde) AS closing_id FROM prices) AS p
        ON p.barras = d.barras AND p.fecha_vigencia_desde = d.price_day
    LEFT JOIN (SELECT DISTINCT sucursal, barras, fecha FROM moves) AS o
        ON o.sucursal = d.sucursal AND o.barras = d.barras AND o.fecha = d.fecha
    WHERE (d.day_case IN (2, 4) OR p.id_costo_unificado = p.closing_id) AND (d.day_case <> 3 OR o.barras IS NULL)
),
positions AS (
    SELECT DISTINCT * FROM combined WHERE day_case < 4
    UNION ALL
    SELECT * FROM combined WHERE day_case = 4
)
SELECT codigo, barras, movimientos_agrupados, total_unidades, costo_unitario, costo_anterior,
       precio_actual_mayorista, precio_actual_minorista,
       CAST(
           CASE
               WHEN lead(costo_unitario) OVER item <> costo_unitario
                   THEN (lead(costo_unitario) OVER item - lead(costo_anterior) OVER item) * total_unidades
               ELSE 0
           END AS DECIMAL(38, 2)
       ) AS resultado_por_tenencia,
       sucursal, fecha_stock, run, day_case
FROM positions
WINDOW item AS (
    PARTITION BY run, sucursal, codigo
    ORDER BY fecha_stock, barras, costo_unitario NULLS FIRST, costo_anterior NULLS FIRST, total_unidades NULLS FIRST,
             movimientos_agrupados NULLS FIRST, precio_actual_mayorista NULLS FIRST, precio_actual_minorista NULLS FIRST
)
