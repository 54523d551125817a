WITH lines AS (
    SELECT id_movimiento, sucursal, codigo_articulo, tipo_movimiento, quantity AS cantidad_movimiento
    FROM (${distinct_movements})
    WHERE quantity IS NOT NULL
),
usual AS (
    SELECT sucursal, codigo_articulo, tipo_movimiento, quantities[middle] AS usual_quantity,
           list_sort(list_transform(quantities, lambda q: abs(q - quantities[middle])))[middle] AS usual_deviation
    FROM (
        SELECT sucursal, codigo_articulo, tipo_movimiento,
               list_sort(list(cantidad_movimiento)) AS quantities, (count(*) + 1) // 2 AS middle
        FROM lines
        GROUP BY ALL
        HAVING count(*) >= 10
    )
)
SELECT lines.*, usual_quantity, usual_deviation
FROM lines
JOIN usual USING (sucursal, codigo_articulo, tipo_movimiento)
WHERE abs(cantidad_movimiento - usual_quantity) > 20 * (usual_deviation + abs(usual_quantity))
