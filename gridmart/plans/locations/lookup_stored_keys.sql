WITH members AS (FROM extended_places WHERE base = 'legacy' AND NOT is_new),
states AS (SELECT estado_c, min(id_estado) AS state_key FROM legacy_rows GROUP BY ALL)
SELECT posicao, id_ocorrencia, f.cidade_c AS cidade, f.estado_c AS estado, id_cidade,
    CASE WHEN base IS NOT NULL THEN m.id_estado ELSE state_key END AS id_estado, id_cidade_estado,
    CASE WHEN base IS NOT NULL THEN 'pair' WHEN state_key IS NOT NULL THEN 'state' ELSE 'none' END
        AS matched
FROM incident_rows f
LEFT JOIN members m ON m.cidade_c = f.cidade_c AND m.estado_c IS NOT DISTINCT FROM f.estado_c
LEFT JOIN states s ON s.estado_c = f.estado_c
