SELECT barras, fecha_vigencia_desde, id_costo_unificado, costo, precio_minorista, precio_mayorista,
       coalesce(lead(costo) OVER newest_first, costo) AS costo_anterior
FROM costos
WHERE barras IS NOT NULL AND fecha_vigencia_desde IS NOT NULL
WINDOW newest_first AS (PARTITION BY barras ORDER BY fecha_vigencia_desde DESC, id_costo_unificado DESC)
QUALIFY row_number() OVER newest_first = 1
