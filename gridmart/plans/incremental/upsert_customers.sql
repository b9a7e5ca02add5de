WITH sides AS (
    SELECT id_cliente, entrega < DATE '2024-01-01' AS is_stored,
        {nome_cliente: nome_c, cidade: cidade_c, estado: estado_c, tipo_cliente: tipo_cliente,
            data_adesao: data_c} AS v
    FROM customer_rows WHERE id_cliente IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_cliente, is_stored ORDER BY posicao DESC) = 1
)
SELECT id_cliente, unnest(coalesce(d.v, s.v)),
    CASE
        WHEN s.v IS NULL THEN 'inserted'
        WHEN d.v IS NOT NULL AND d.v IS DISTINCT FROM s.v THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM (FROM sides WHERE is_stored) s FULL JOIN (FROM sides WHERE NOT is_stored) d USING (id_cliente)
