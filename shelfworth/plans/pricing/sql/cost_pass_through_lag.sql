WITH kept AS (
    SELECT barras, fecha_vigencia_desde AS day,
           arg_max(costo, id_costo_unificado) AS cost, arg_max(precio_minorista, id_costo_unificado) AS price
    FROM costos
    WHERE barras IS NOT NULL AND fecha_vigencia_desde IS NOT NULL AND costo > 0 AND precio_minorista > 0
    GROUP BY ALL
),
rises AS (
    SELECT barras, day AS rise_day, lag(cost) OVER kept_days AS old_cost, cost AS new_cost, lag(price) OVER kept_days AS old_price
    FROM kept
    WINDOW kept_days AS (PARTITION BY barras ORDER BY day)
    QUALIFY new_cost > old_cost
)
SELECT r.*, min(k.day) AS follow_day, arg_min(k.price, k.day) AS new_price, CAST(min(k.day - r.rise_day) AS INTEGER) AS lag_days
FROM rises AS r
LEFT JOIN kept AS k ON k.barras = r.barras AND k.day >= r.rise_day AND k.price > r.old_price
GROUP BY ALL
