WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS parts(line, place)
),
hosts AS (SELECT source, count(*) AS pages FROM documents GROUP BY source),
boilerplate AS (
    SELECT l.source, content
    FROM lines AS l
    JOIN hosts AS h ON h.source IS NOT DISTINCT FROM l.source
    WHERE content <> ''
    GROUP BY l.source, content, pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) * 100 > pages
)
SELECT d.doc_id, d.source,
       CASE WHEN d.text IS NOT NULL
           THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.content IS NULL), '')
       END AS text,
       count(line) AS n_lines, count(b.content) AS n_lines_removed
FROM documents AS d
LEFT JOIN lines AS l USING (doc_id)
LEFT JOIN boilerplate AS b ON b.source IS NOT DISTINCT FROM d.source AND b.content = l.content
GROUP BY d.doc_id, d.source, d.text
