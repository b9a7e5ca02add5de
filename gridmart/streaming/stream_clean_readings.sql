SELECT id_medicao, id_cliente, r.data_medicao AS raw_date,
    strftime(data_c, '%d/%m/%Y') AS data_medicao, consumo_kwh, tipo_medicao
FROM distinct_readings r
