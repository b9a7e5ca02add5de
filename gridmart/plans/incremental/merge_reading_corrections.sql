SELECT id_medicao, posicao, id_cliente, data_c AS data_medicao, consumo_c AS consumo_kwh,
    tipo_medicao, coalesce(strftime(data_c, '%Y-%m'), 'unknown') AS ano_mes
FROM current_readings
