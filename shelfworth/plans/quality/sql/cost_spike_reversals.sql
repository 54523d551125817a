WITH costs AS (${daily_costs})
SELECT c.barras, c.fecha_vigencia_desde, c.id_costo_unificado, c.costo, c.old_cost AS cost_before, n.costo AS cost_after,
       CASE
           WHEN c.costo >= 3 * c.old_cost AND c.costo >= 3 * n.costo THEN 'up'
           WHEN c.old_cost >= 3 * c.costo AND n.costo >= 3 * c.costo THEN 'down'
       END AS direction,
       CAST(n.fecha_vigencia_desde - c.fecha_vigencia_desde AS INTEGER) AS days_in_force
FROM costs AS c
JOIN costs AS n ON n.barras = c.barras AND n.previous_day = c.fecha_vigencia_desde
WHERE direction IS NOT NULL
