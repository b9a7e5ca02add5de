SELECT posicao, id_cidade, id_estado, id_cidade_estado AS old_key,
    CASE WHEN id_cidade >= 0 AND id_estado BETWEEN 0 AND 99 THEN id_cidade * 100 + id_estado END
        AS new_key,
    CASE WHEN new_key IS NOT NULL THEN printf('%03d%02d', id_cidade, id_estado) END AS key_text,
    count(id_cidade_estado) OVER (PARTITION BY id_cidade_estado) AS sharing,
    new_key IS DISTINCT FROM old_key AS changed
FROM legacy_rows
