WITH days AS (SELECT fecha FROM (${quarter_days}) WHERE fecha > DATE '2024-03-31' - 84),
daily AS (
    SELECT sucursal, codigo, fecha, sum(quantity) AS units, sum(quantity) FILTER (quantity > 100) AS bulk
    FROM (${attributed_sale_lines})
    JOIN days USING (fecha)
    GROUP BY ALL
),
demand AS (
    SELECT sucursal, codigo, avg(coalesce(units, 0)) AS daily_units, stddev_pop(coalesce(units, 0)) AS daily_deviation,
           CAST(coalesce(sum(bulk), 0) AS BIGINT) AS bulk_units
    FROM (SELECT DISTINCT sucursal, codigo, min(fecha) OVER (PARTITION BY sucursal) AS opened FROM daily)
    JOIN days ON fecha >= opened
    LEFT JOIN daily USING (sucursal, codigo, fecha)
    GROUP BY ALL
)
SELECT demand.*,
       CAST(ceil(daily_units * 7 + daily_deviation * 1.65 * sqrt(7)) AS BIGINT) AS reorder_point,
       stock_units,
       greatest(reorder_point - greatest(stock_units, 0), 0) AS order_units
FROM demand
LEFT JOIN (FROM (${stock_levels}) WHERE DATE '2024-03-31' BETWEEN since AND until) USING (sucursal, codigo)
