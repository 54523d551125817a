WITH starts AS (
    SELECT *
    FROM (${daily_prices})
    QUALIFY [costo, precio_minorista, precio_mayorista] IS DISTINCT FROM
        lag([costo, precio_minorista, precio_mayorista]) OVER (PARTITION BY barras ORDER BY fecha_vigencia_desde)
)
SELECT barras, fecha_vigencia_desde AS valid_from, lead(fecha_vigencia_desde) OVER versions - 1 AS valid_to,
       CAST(row_number() OVER versions AS INTEGER) AS version_number, costo, precio_minorista, precio_mayorista
FROM starts
WINDOW versions AS (PARTITION BY barras ORDER BY fecha_vigencia_desde)
