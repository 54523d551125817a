WITH costs AS (SELECT * FROM (${item_costs}) WHERE unit_cost > 0),
sold AS (
    SELECT codigo, CAST(date_trunc('month', fecha) AS DATE) AS month_start, CAST(sum(quantity) AS BIGINT) AS units
    FROM (${sale_lines})
    WHERE fecha BETWEEN DATE '2023-10-01' AND DATE '2024-04-30'
    GROUP BY ALL
    HAVING units > 0
),
factors AS (
    SELECT i.id_seccion, month_start, count(*) AS item_count,
           sum(units * closing.unit_cost) / sum(units * opening.unit_cost) AS month_factor
    FROM sold AS s
    JOIN costs AS opening ON opening.codigo = s.codigo AND month_start - 1 BETWEEN opening.since AND opening.until
    JOIN costs AS closing ON closing.codigo = s.codigo AND last_day(month_start) BETWEEN closing.since AND closing.until
    LEFT JOIN (${item_sections}) AS i ON i.codigo = s.codigo
    GROUP BY ALL
)
SELECT *, 100 * product(month_factor) OVER (PARTITION BY id_seccion ORDER BY month_start) AS cost_index FROM factors
