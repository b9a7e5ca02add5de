SELECT id_medicao, r.id_cliente, r.data_c AS data_medicao, c.posicao AS customer_posicao,
    cidade_c AS cidade, estado_c AS estado
FROM current_readings r
LEFT JOIN customer_rows c ON c.id_cliente = r.id_cliente AND c.entrega <= r.data_c
QUALIFY row_number() OVER (PARTITION BY id_medicao ORDER BY c.posicao DESC) = 1
