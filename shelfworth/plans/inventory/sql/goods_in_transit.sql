WITH under_way AS (
    SELECT d.fecha AS month_end, t.id_remito, t.codigo_articulo, from_branch, sent_day, status,
           sum(CASE m.tipo_movimiento WHEN 'ENVIO' THEN quantity WHEN 'RECEPCION' THEN -quantity END) AS pending
    FROM (${transfer_matching}) AS t
    JOIN (${season_days}) AS d ON d.fecha >= sent_day AND (status = 'not_received' OR d.fecha < received_day)
    JOIN (${distinct_movements}) AS m
        ON m.id_remito = t.id_remito AND m.codigo_articulo = t.codigo_articulo AND m.fecha <= d.fecha
    WHERE d.fecha = last_day(d.fecha)
    GROUP BY ALL
)
SELECT month_end, from_branch, count(*) AS transfers, CAST(sum(pending) AS BIGINT) AS units,
       coalesce(sum(pending * unit_cost), 0) AS transit_value,
       coalesce(sum(pending * unit_cost) FILTER (status = 'not_received'), 0) AS unreceived_value
FROM under_way
LEFT JOIN (${item_costs}) AS c ON c.codigo = codigo_articulo AND sent_day BETWEEN c.since AND c.until
WHERE pending > 0
GROUP BY ALL
