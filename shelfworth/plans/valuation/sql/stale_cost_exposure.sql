WITH costs AS (SELECT * FROM (${item_costs}) WHERE since <= DATE '2024-03-31'),
standing AS (
    SELECT c.codigo, c.unit_cost,
           coalesce(max(h.until) FILTER (h.unit_cost <> c.unit_cost) + 1, min(h.since)) AS unchanged_since
    FROM costs AS c
    JOIN costs AS h ON h.codigo = c.codigo
    WHERE c.until >= DATE '2024-03-31'
    GROUP BY ALL
)
SELECT codigo, unit_cost, unchanged_since, CAST(DATE '2024-03-31' - unchanged_since AS INTEGER) AS age_days,
       CAST(sum(s.stock_units) AS BIGINT) AS stock_units, sum(s.stock_units * unit_cost) AS stock_value
FROM standing
JOIN (${stock_levels}) AS s USING (codigo)
WHERE DATE '2024-03-31' BETWEEN s.since AND s.until AND s.stock_units > 0 AND age_days > 60
GROUP BY ALL
