-- A shortest path has fewer links than its family has items.
WITH RECURSIVE links AS MATERIALIZED (${item_links}),
costs AS MATERIALIZED (SELECT codigo, unit_cost FROM (${item_costs}) WHERE DATE '2024-03-31' BETWEEN since AND until),
walks AS (
    SELECT codigo, family_items, codigo AS relative, 0 AS hops FROM (${barcode_families}) ANTI JOIN costs USING (codigo)
    UNION
    SELECT w.codigo, w.family_items, l.relative, w.hops + 1
    FROM walks AS w
    JOIN links AS l ON l.codigo = w.relative
    WHERE w.hops + 1 < w.family_items
)
SELECT w.codigo, c.codigo AS source_code, CASE WHEN c.codigo IS NOT NULL THEN w.hops END AS hops, c.unit_cost
FROM walks AS w
LEFT JOIN costs AS c ON c.codigo = w.relative
QUALIFY row_number() OVER (PARTITION BY w.codigo ORDER BY c.codigo IS NULL, w.hops, c.codigo) = 1
