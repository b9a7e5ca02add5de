-- DuckDB measures edits in bytes, so the few non-ASCII letters get one-byte stand-ins.
WITH unseen AS (
    SELECT cidade_c, estado_c, count(*) AS n_rows
    FROM incident_rows ANTI JOIN legacy_rows USING (cidade_c, estado_c)
    WHERE cidade_c <> '' AND estado_c IS NOT NULL
    GROUP BY ALL
), near AS (
    SELECT u.cidade_c, estado_c, s.cidade_c AS suggestion, levenshtein(
        translate(u.cidade_c, 'ªºØŁ' || chr(160), 'abcde'),
        translate(s.cidade_c, 'ªºØŁ' || chr(160), 'abcde'))::INT AS distance
    FROM unseen u JOIN legacy_rows s USING (estado_c)
    WHERE s.cidade_c <> '' AND distance <= 2
)
SELECT cidade_c AS cidade, estado_c AS estado, n_rows, suggestion, distance
FROM unseen LEFT JOIN near USING (cidade_c, estado_c)
QUALIFY row_number() OVER (PARTITION BY cidade_c, estado_c ORDER BY distance, suggestion) = 1
