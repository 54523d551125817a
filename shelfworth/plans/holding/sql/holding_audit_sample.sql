WITH amounts AS (
    SELECT sucursal, fecha_stock, codigo, sum(resultado_por_tenencia) AS amount
    FROM (${chain_rows})
    GROUP BY ALL
    HAVING amount <> 0
),
stretches AS (
    SELECT *, sum(abs(amount)) OVER (ORDER BY sucursal, fecha_stock, codigo) AS stretch_end, sum(abs(amount)) OVER () AS whole
    FROM amounts
)
SELECT CAST(draw AS INTEGER) AS draw, sucursal, fecha_stock, codigo, amount
FROM stretches, range(1, 501) AS draws(draw)
WHERE 1000 * (stretch_end - abs(amount)) < whole * (2 * draw - 1) AND whole * (2 * draw - 1) <= 1000 * stretch_end
