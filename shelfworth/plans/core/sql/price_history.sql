SELECT id_costo_unificado, fecha_vigencia_desde, barras, costo, precio_minorista, precio_mayorista FROM costos
