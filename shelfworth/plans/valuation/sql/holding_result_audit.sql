WITH booked AS (
    SELECT sucursal, codigo, fecha_stock AS fecha, sum(resultado_por_tenencia) AS booked
    FROM (${chain_holding_run})
    GROUP BY ALL
    HAVING booked <> 0
),
actual AS (
    SELECT sucursal, codigo, fecha, holding_result AS actual
    FROM (${gapless_daily_position})
    WHERE holding_result <> 0 AND sucursal IN (SELECT sucursal FROM sucursales)
)
SELECT sucursal, CAST(date_trunc('month', fecha) AS DATE) AS month_start,
       CASE WHEN actual IS NULL THEN 'phantom' WHEN booked IS NULL THEN 'missed' WHEN booked = actual THEN 'agrees'
            ELSE 'misstated' END AS finding,
       count(*) AS item_days,
       coalesce(sum(booked), 0) AS booked_result,
       coalesce(sum(actual), 0) AS actual_result,
       booked_result - actual_result AS overstated_by
FROM booked
FULL JOIN actual USING (sucursal, codigo, fecha)
GROUP BY 1, 2, 3
