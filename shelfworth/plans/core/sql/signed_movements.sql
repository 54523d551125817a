-- Movement lines, redeliveries included, with their sign and units read.
SELECT *, codigo_articulo AS codigo, CAST(cantidad_movimiento AS BIGINT) AS quantity, quantity * sign AS units
FROM (
    SELECT *,
           TRY_CAST(regexp_extract(multiplicador_stock, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS sign
    FROM movimientos
)
