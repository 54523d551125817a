SELECT *, codigo_articulo IN (SELECT codigo FROM articulos) AS item_known,
       (SELECT min(codigo) FROM articulos WHERE barras = codigo_barra) AS barcode_owner
FROM (
    SELECT codigo_articulo, codigo_barra, count(DISTINCT id_movimiento) AS movements, count(DISTINCT sucursal) AS branches,
           min(fecha) AS first_day, max(fecha) AS last_day
    FROM movimientos
    WHERE codigo_articulo IS NOT NULL AND codigo_barra IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM articulos WHERE codigo = codigo_articulo AND barras = codigo_barra)
    GROUP BY ALL
)
