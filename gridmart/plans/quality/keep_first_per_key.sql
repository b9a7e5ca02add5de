SELECT id_medicao, posicao, id_cliente, data_medicao, consumo_kwh, tipo_medicao, n_rows,
    count(*) OVER (PARTITION BY id_medicao) AS n_versions
FROM distinct_readings
JOIN (SELECT id_medicao, count(*) AS n_rows FROM medicoes_energia GROUP BY ALL) USING (id_medicao)
QUALIFY row_number() OVER (PARTITION BY id_medicao ORDER BY posicao) = 1
