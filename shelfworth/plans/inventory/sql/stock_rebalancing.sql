-- Every single unit is numbered and paired.
WITH balances AS (
    SELECT s.sucursal, s.codigo, greatest(s.stock_units, 0) AS held, CAST(greatest(sum(v.quantity), 0) AS BIGINT) AS sold
    FROM (${stock_levels}) AS s
    LEFT JOIN (${sale_lines}) AS v
        ON v.sucursal = s.sucursal AND v.codigo = s.codigo AND v.fecha BETWEEN DATE '2024-03-18' AND DATE '2024-03-31'
    WHERE DATE '2024-03-31' BETWEEN s.since AND s.until
    GROUP BY ALL
),
spare AS (
    SELECT codigo, sucursal AS from_branch, row_number() OVER (PARTITION BY codigo ORDER BY sucursal) AS unit_number
    FROM (SELECT *, unnest(range(held - 3 * sold)) FROM balances)
),
needed AS (
    SELECT codigo, sucursal AS to_branch, row_number() OVER (PARTITION BY codigo ORDER BY sucursal) AS unit_number
    FROM (SELECT *, unnest(range(sold - held)) FROM balances)
)
SELECT codigo, from_branch, to_branch, count(*) AS units FROM spare JOIN needed USING (codigo, unit_number) GROUP BY ALL
