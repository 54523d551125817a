SELECT barras, fecha_vigencia_desde, previous_day, old_cost, costo AS new_cost, costo / old_cost AS cost_ratio
FROM (${daily_costs})
WHERE abs(costo - old_cost) > 0.25 * old_cost
