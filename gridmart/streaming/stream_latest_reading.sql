SELECT id_cliente, posicao, id_medicao, data_c AS data_medicao, consumo_c AS consumo_kwh
FROM reading_rows
WHERE id_cliente IS NOT NULL AND data_c <= entrega
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY data_c DESC, posicao DESC) = 1
