WITH checked AS (
    SELECT *, CAST(fecha_carga AS DATE) AS load_day, row_number() OVER (PARTITION BY id_movimiento) AS delivery,
           CASE
               WHEN sucursal IS NULL OR sucursal NOT IN (SELECT sucursal FROM sucursales) THEN 'branch'
               WHEN fecha IS NULL OR fecha > load_day OR fecha < load_day - 90 THEN 'day'
               WHEN codigo_articulo IS NULL OR codigo_articulo NOT IN (SELECT codigo FROM articulos) THEN 'item'
               WHEN quantity IS NULL THEN 'quantity'
               WHEN sign IS NULL OR sign NOT IN (-1, 0, 1) THEN 'sign'
               ELSE 'ok'
           END AS status
    FROM (${signed_movements})
)
SELECT load_day, status, count(DISTINCT id_movimiento) AS movements, count(*) FILTER (delivery > 1) AS copies_dropped,
       CAST(sum(units) FILTER (status = 'ok' AND delivery = 1) AS BIGINT) AS net_units
FROM checked
GROUP BY ALL
