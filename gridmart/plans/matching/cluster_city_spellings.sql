-- DuckDB measures edits in bytes, so the few non-ASCII letters get one-byte stand-ins.
WITH RECURSIVE spellings AS (
    SELECT cidade_c AS city, estado_c AS state, translate(cidade_c, 'ªºØŁ' || chr(160), 'abcde')
        AS bytes, count(*) AS n_rows
    FROM (FROM customer_rows UNION ALL BY NAME FROM incident_rows)
    WHERE cidade_c <> '' AND estado_c IS NOT NULL
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT state, a.city, b.city AS other
    FROM spellings a JOIN spellings b USING (state)
    WHERE abs(length(a.city) - length(b.city)) <= 1 AND levenshtein(a.bytes, b.bytes) <= 1
), reach AS (
    FROM links
    UNION
    SELECT r.state, r.city, l.other
    FROM reach r JOIN links l ON l.state = r.state AND l.city = r.other
)
SELECT s.city AS cidade, s.state AS estado, s.n_rows,
    first(o.city ORDER BY o.n_rows DESC, o.city) AS standard_cidade, count(*) AS group_size
FROM spellings s
JOIN reach r USING (state, city)
JOIN spellings o ON o.state = r.state AND o.city = r.other
GROUP BY ALL
