SELECT c.codigo, c.fecha, c.old_cost, c.new_cost,
       CAST(coalesce(sum(s.stock_units), 0) AS BIGINT) AS units_held,
       count(*) FILTER (s.stock_units > 0) AS branches_holding,
       coalesce(sum(s.stock_units * (c.new_cost - c.old_cost)), 0) AS revaluation
FROM (${cost_changes}) AS c
LEFT JOIN (${stock_levels}) AS s ON s.codigo = c.codigo AND c.fecha - 1 BETWEEN s.since AND s.until
GROUP BY ALL
