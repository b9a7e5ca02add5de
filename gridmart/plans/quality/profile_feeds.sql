WITH cells AS (
    SELECT 'clientes' AS feed, *
    FROM (SELECT COLUMNS(* EXCLUDE (posicao, entrega))::VARCHAR FROM clientes)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'medicoes_energia', *
    FROM (SELECT COLUMNS(* EXCLUDE (posicao, entrega))::VARCHAR FROM medicoes_energia)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'ocorrencias_tecnicas', *
    FROM (SELECT COLUMNS(* EXCLUDE (posicao, entrega))::VARCHAR FROM ocorrencias_tecnicas)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'perdas_energia', *
    FROM (SELECT COLUMNS(* EXCLUDE (posicao, entrega))::VARCHAR FROM perdas_energia)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), counted AS (
    SELECT *, nullif(count(value) OVER (PARTITION BY feed, column_name, value), 0) AS frequency
    FROM cells
)
SELECT feed, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(*) FILTER (regexp_full_match(value, '[\s\pZ\x0b\x1c-\x1f\x85]*')) AS n_blank,
    count(DISTINCT value) AS n_distinct, max(length(value))::INT AS max_length,
    first(value ORDER BY frequency DESC NULLS LAST, value) AS top_value,
    max(frequency) AS top_count
FROM counted
GROUP BY ALL
