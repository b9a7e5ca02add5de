-- DuckDB measures edits in bytes, so the no-break space gets a one-byte stand-in.
WITH RECURSIVE people AS (
    SELECT id_cliente, cidade_c, estado_c, replace(lower(nome_c), chr(160), '_') AS name
    FROM current_customers
    WHERE cidade_c <> '' AND nome_c <> ''
), links AS MATERIALIZED (
    SELECT a.id_cliente, b.id_cliente AS other
    FROM people a JOIN people b USING (cidade_c, estado_c)
    WHERE abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 1
), reach AS (
    SELECT id_cliente, id_cliente AS other FROM current_customers
    UNION
    SELECT r.id_cliente, l.other FROM reach r JOIN links l ON l.id_cliente = r.other
)
SELECT id_cliente, min(other) AS master_id, count(*) AS group_size
FROM reach
GROUP BY ALL
