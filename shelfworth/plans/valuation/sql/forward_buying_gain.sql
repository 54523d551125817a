WITH costs AS (${item_costs})
SELECT p.sucursal, i.id_seccion, CAST(date_trunc('month', p.fecha) AS DATE) AS month_start,
       CAST(sum(p.units_bought) AS BIGINT) AS units_bought,
       sum(p.units_bought * paid.unit_cost) AS purchase_value,
       CAST(coalesce(sum(p.units_bought) FILTER (later.unit_cost > paid.unit_cost), 0) AS BIGINT) AS units_before_rise,
       sum(p.units_bought * (later.unit_cost - paid.unit_cost)) AS timing_gain
FROM (${daily_purchases}) AS p
JOIN costs AS paid ON paid.codigo = p.codigo AND p.fecha BETWEEN paid.since AND paid.until
JOIN costs AS later ON later.codigo = p.codigo AND p.fecha + 14 BETWEEN later.since AND later.until
LEFT JOIN (${item_sections}) AS i ON i.codigo = p.codigo
GROUP BY ALL
