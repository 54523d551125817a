WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(
               generate_series(1, greatest(len(words) - 4, 1)), lambda place: array_to_string(words[place:place + 4], ' ')
           )) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles AS x
        JOIN shingles AS y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS x ON x.doc_id = a
    JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reachable
LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
