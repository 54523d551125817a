-- A branch-item's stock on every day from since to until.
SELECT sucursal, codigo, fecha_stock AS since,
       coalesce(lead(fecha_stock) OVER (PARTITION BY sucursal, codigo ORDER BY fecha_stock) - 1, DATE '9999-12-31') AS until,
       CAST(existencia AS BIGINT) AS stock_units
FROM (
    SELECT *
    FROM existencias
    WHERE existencia IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sucursal, codigo, fecha_stock ORDER BY fecha_carga DESC, existencia DESC) = 1
)
