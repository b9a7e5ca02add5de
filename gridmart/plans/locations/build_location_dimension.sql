SELECT cidade_c AS cidade, estado_c AS estado, id_cidade, id_estado,
    id_cidade * 100 + id_estado AS id_cidade_estado,
    printf('%03d%02d', id_cidade, id_estado) AS key_text,
    row_number() OVER (ORDER BY estado_c NULLS LAST, cidade_c) AS sort_no
FROM built_places
