WITH changes AS (
    SELECT codigo, fecha, precio_minorista AS price, lag(precio_minorista) OVER days AS regular_price,
           coalesce(costo <= 0 OR precio_minorista NOT BETWEEN costo * 0.5 AND costo * 4, false) AS is_doubtful
    FROM (${item_amounts})
    WHERE fecha <= DATE '2024-04-30'
    WINDOW days AS (PARTITION BY codigo ORDER BY fecha)
    QUALIFY price IS DISTINCT FROM regular_price
),
cuts AS (
    SELECT codigo, fecha AS start_day, CAST(lead(fecha) OVER item - fecha AS INTEGER) AS days, regular_price,
           price AS promotion_price, is_doubtful
    FROM changes
    WINDOW item AS (PARTITION BY codigo ORDER BY fecha)
    QUALIFY price * 100 <= regular_price * 95 AND lead(price) OVER item > price AND days <= 21
        AND fecha - 28 >= DATE '2023-10-01'
),
sold AS (
    SELECT c.*,
           CAST(coalesce(sum(quantity) FILTER (fecha < start_day), 0) AS BIGINT) AS units_before,
           CAST(coalesce(sum(quantity) FILTER (fecha >= start_day), 0) AS BIGINT) AS units_during,
           CAST(coalesce(sum(quantity) FILTER (quantity > 100), 0) AS BIGINT) AS bulk_units
    FROM cuts AS c
    LEFT JOIN (${attributed_sale_lines}) AS s ON s.codigo = c.codigo AND s.fecha BETWEEN start_day - 28 AND start_day + days - 1
    GROUP BY ALL
)
SELECT *, (units_during / days) / nullif(units_before / 28, 0) AS lift FROM sold
