SELECT cidade_c AS cidade, estado_c AS estado, id_cidade, id_estado, id_cidade_estado, is_new,
    row_number() OVER (ORDER BY estado_c NULLS LAST, cidade_c) AS sort_no
FROM extended_places
WHERE base = 'legacy'
