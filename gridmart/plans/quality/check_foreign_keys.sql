SELECT posicao, id_medicao, id_cliente, data_medicao, consumo_kwh,
    count(*) OVER (PARTITION BY id_cliente) AS customer_orphans
FROM distinct_readings ANTI JOIN clientes USING (id_cliente)
WHERE id_cliente IS NOT NULL
