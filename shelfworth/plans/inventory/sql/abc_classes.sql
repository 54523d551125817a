WITH sold AS (
    SELECT s.sucursal, s.codigo, sum(s.quantity * c.unit_cost) AS cost_of_sales
    FROM (${sale_lines}) AS s
    JOIN (${item_costs}) AS c ON c.codigo = s.codigo AND s.fecha BETWEEN c.since AND c.until
    WHERE s.sucursal IS NOT NULL
    GROUP BY ALL
    HAVING cost_of_sales > 0
),
ranked AS (
    SELECT *, row_number() OVER by_size AS place, sum(cost_of_sales) OVER by_size AS running,
           sum(cost_of_sales) OVER (PARTITION BY sucursal) AS whole
    FROM sold
    WINDOW by_size AS (PARTITION BY sucursal ORDER BY cost_of_sales DESC, codigo)
)
SELECT sucursal, codigo, cost_of_sales, place,
       CASE
           WHEN running - cost_of_sales < 0.8 * whole THEN 'A'
           WHEN running - cost_of_sales < 0.95 * whole THEN 'B'
           ELSE 'C'
       END AS abc_class,
       running / whole AS running_share
FROM ranked
