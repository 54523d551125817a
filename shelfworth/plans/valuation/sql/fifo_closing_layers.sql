WITH stock AS (SELECT * FROM (${stock_levels}) WHERE DATE '2024-03-31' BETWEEN since AND until AND stock_units > 0),
costs AS (${item_costs}),
purchases AS (
    SELECT * FROM (${daily_purchases}) WHERE fecha <= DATE '2024-03-31'
    UNION ALL
    SELECT sucursal, codigo, NULL, stock_units FROM stock
),
layers AS (
    SELECT sucursal, codigo, fecha AS purchase_day,
           CAST(least(units_bought, stock_units - (sum(units_bought) OVER newer - units_bought)) AS BIGINT) AS layer_units
    FROM purchases
    JOIN stock USING (sucursal, codigo)
    WINDOW newer AS (PARTITION BY sucursal, codigo ORDER BY fecha DESC NULLS LAST)
)
SELECT l.*, bought.unit_cost AS purchase_cost,
       CAST(layer_units * (closing.unit_cost - bought.unit_cost) AS DECIMAL(38, 2)) AS unrealized_gain
FROM layers AS l
LEFT JOIN costs AS bought ON bought.codigo = l.codigo AND purchase_day BETWEEN bought.since AND bought.until
LEFT JOIN costs AS closing ON closing.codigo = l.codigo AND DATE '2024-03-31' BETWEEN closing.since AND closing.until
WHERE layer_units > 0
