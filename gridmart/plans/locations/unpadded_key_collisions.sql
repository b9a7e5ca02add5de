WITH keyed AS (
    SELECT cidade_c AS cidade, estado_c AS estado, id_cidade, id_estado,
        CASE
            WHEN is_new AND estado_c IN (SELECT estado_c FROM built_places)
                THEN concat(id_cidade, id_estado)::BIGINT
            ELSE id_cidade_estado
        END AS old_key,
        id_cidade_estado AS new_key
    FROM extended_places
    WHERE base = 'built'
)
SELECT *, count(old_key) OVER (PARTITION BY old_key) AS sharing
FROM keyed
QUALIFY sharing > 1
