SELECT *, coalesce(lag(costo) OVER entries, costo) AS costo_anterior
FROM (${price_history})
WINDOW entries AS (PARTITION BY barras ORDER BY fecha_vigencia_desde NULLS FIRST, id_costo_unificado)
