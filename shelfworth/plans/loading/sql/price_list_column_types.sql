WITH cells AS (
    SELECT archivo, CAST(place AS INTEGER) AS column_position, names[place] AS column_name,
           is_data AND len(fields) = len(names) AS counts, CASE WHEN counts THEN fields[place] END AS text
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM (${price_list_fields}))
)
SELECT archivo, column_position, column_name, count(text) AS filled, count(*) FILTER (counts AND text IS NULL) AS missing,
       CASE
           WHEN filled = 0 THEN 'string'
           WHEN filled = count(*) FILTER (regexp_full_match(text, '-?[0-9]+')) THEN 'integer'
           WHEN filled = count(*) FILTER (regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
           WHEN filled = count(*) FILTER (length(text) = 10 AND CAST(TRY_CAST(text AS DATE) AS VARCHAR) = text) THEN 'date'
           ELSE 'string'
       END AS inferred_type
FROM cells
GROUP BY archivo, column_position, column_name
