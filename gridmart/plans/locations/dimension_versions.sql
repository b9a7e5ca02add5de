WITH places AS (
    SELECT cidade_c, estado_c, min([year(entrega), posicao]) AS seen FROM incident_rows GROUP BY ALL
), states AS (
    SELECT estado_c, row_number() OVER (ORDER BY min(seen)) AS id_estado
    FROM places WHERE estado_c IS NOT NULL GROUP BY estado_c
)
SELECT cidade_c AS cidade, estado_c AS estado, row_number() OVER (ORDER BY seen) AS id_cidade,
    id_estado, id_cidade * 100 + id_estado AS id_cidade_estado,
    dense_rank() OVER (ORDER BY seen[1])::INT AS since_version
FROM places LEFT JOIN states USING (estado_c)
