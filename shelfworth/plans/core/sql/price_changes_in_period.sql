SELECT *
FROM (${latest_price_per_day})
WHERE fecha_vigencia_desde BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
