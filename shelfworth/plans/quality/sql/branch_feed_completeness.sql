WITH moved AS (
    SELECT sucursal, fecha, count(*) AS lines, count(*) FILTER (CAST(fecha_carga AS DATE) > fecha) AS late,
           CAST(max(CAST(fecha_carga AS DATE) - fecha) AS INTEGER) AS max_delay_days
    FROM (${distinct_movements})
    GROUP BY sucursal, fecha
),
stocked AS (SELECT sucursal, fecha_stock AS fecha, count(DISTINCT codigo) AS items FROM existencias GROUP BY ALL)
SELECT sucursal, fecha, coalesce(lines, 0) AS movements, coalesce(late, 0) AS late_movements, max_delay_days,
       coalesce(items, 0) AS stocked_items,
       CASE
           WHEN movements = 0 AND stocked_items = 0 THEN 'silent'
           WHEN movements = 0 THEN 'no_movements'
           WHEN stocked_items = 0 THEN 'no_stock'
           WHEN late_movements > movements / 2 THEN 'late'
           ELSE 'ok'
       END AS status
FROM (SELECT sucursal, fecha FROM sucursales, (${season_days}))
LEFT JOIN moved USING (sucursal, fecha)
LEFT JOIN stocked USING (sucursal, fecha)
