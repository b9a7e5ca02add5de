WITH starts AS (
    FROM customer_rows WHERE id_cliente IS NOT NULL
    QUALIFY [cidade_c, estado_c, tipo_c] IS DISTINCT FROM
        lag([cidade_c, estado_c, tipo_c]) OVER (PARTITION BY id_cliente ORDER BY posicao)
)
SELECT id_cliente, (row_number() OVER successive)::INT AS version, cidade_c AS cidade,
    estado_c AS estado, tipo_c AS tipo_cliente, entrega AS valid_from,
    lead(entrega) OVER successive AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW successive AS (PARTITION BY id_cliente ORDER BY posicao)
