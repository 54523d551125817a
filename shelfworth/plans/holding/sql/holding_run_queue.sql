WITH runs AS MATERIALIZED (
    SELECT id_corrida AS run, sucursal, TRY_CAST(fecha_inicial AS DATE) AS first_day, TRY_CAST(fecha_final AS DATE) AS last_day
    FROM corridas
    WHERE sucursal IN (SELECT sucursal FROM sucursales)
      AND regexp_full_match(fecha_inicial, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND regexp_full_match(fecha_final, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND first_day BETWEEN DATE '0001-01-01' AND last_day
)
SELECT * FROM (${table_after_runs})
