SELECT barras, fecha_vigencia_desde, id_costo_unificado, costo, precio_minorista, precio_mayorista, costo_anterior
FROM (${previous_cost})
QUALIFY id_costo_unificado = max(id_costo_unificado) OVER (PARTITION BY barras, fecha_vigencia_desde)
