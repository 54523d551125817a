WITH costs AS (${item_costs})
SELECT new.codigo, new.since AS fecha, old.unit_cost AS old_cost, new.unit_cost AS new_cost
FROM costs AS new
JOIN costs AS old ON old.codigo = new.codigo AND old.until = new.since - 1
WHERE old.unit_cost <> new.unit_cost
