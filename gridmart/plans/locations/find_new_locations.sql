SELECT cidade_c AS cidade, estado_c AS estado,
    estado_c IS NOT NULL AND NOT EXISTS (FROM legacy_rows s WHERE s.estado_c = f.estado_c)
        AS new_state,
    EXISTS (FROM legacy_rows s WHERE s.cidade_c = f.cidade_c) AS known_name,
    count(*) FILTER (is_customer) AS customer_rows,
    count(*) FILTER (NOT is_customer) AS incident_rows
FROM (
    SELECT cidade_c, estado_c, true AS is_customer FROM customer_rows
    UNION ALL SELECT cidade_c, estado_c, false FROM incident_rows
) f
WHERE NOT EXISTS (
    FROM legacy_rows s WHERE s.cidade_c = f.cidade_c AND s.estado_c IS NOT DISTINCT FROM f.estado_c)
GROUP BY cidade_c, estado_c
