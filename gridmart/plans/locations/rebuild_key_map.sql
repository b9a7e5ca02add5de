SELECT coalesce(o.cidade_c, n.cidade_c) AS cidade, coalesce(o.estado_c, n.estado_c) AS estado,
    o.id_cidade AS old_id_cidade, o.id_estado AS old_id_estado,
    n.id_cidade AS new_id_cidade, n.id_estado AS new_id_estado,
    CASE
        WHEN o.cidade_c IS NULL THEN 'added'
        WHEN n.cidade_c IS NULL THEN 'dropped'
        WHEN o.id_cidade = n.id_cidade AND o.id_estado IS NOT DISTINCT FROM n.id_estado THEN 'kept'
        ELSE 'renumbered'
    END AS status
FROM (FROM extended_places WHERE base = 'legacy' AND NOT is_new) o
FULL JOIN built_places n ON n.cidade_c = o.cidade_c AND n.estado_c IS NOT DISTINCT FROM o.estado_c
