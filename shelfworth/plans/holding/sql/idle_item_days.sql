SELECT *
FROM (${days_without_movement}) AS s
WHERE NOT EXISTS (SELECT 1 FROM costos AS c WHERE c.barras = s.barras AND c.fecha_vigencia_desde = s.fecha)
