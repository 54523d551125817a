WITH runs(run, sucursal, first_day, last_day) AS (VALUES (1, '01', DATE '2024-01-01', DATE '2024-03-31')),
prices AS (
    FROM (${previous_cost})
    QUALIFY id_costo_unificado = max(id_costo_unificado) OVER (PARTITION BY barras, fecha_vigencia_desde)
)
SELECT * EXCLUDE (run, day_case) FROM (${rows_at_prices})
