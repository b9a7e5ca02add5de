SELECT posicao, id_medicao, id_cliente, strftime(data_c, '%d/%m/%Y') AS data_medicao,
    consumo_kwh, tipo_medicao
FROM distinct_readings
