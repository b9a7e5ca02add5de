SELECT strftime(data_c, '%Y-%m') AS ano_mes, estado_c AS estado, tipo_c AS tipo_cliente,
    count(*) AS n_readings, count(DISTINCT id_cliente) AS n_customers,
    sum(consumo_c)::DECIMAL(25, 2) AS total_kwh,
    sum(consumo_c)::DOUBLE / count(consumo_c) AS mean_kwh
FROM labelled_readings
WHERE data_c IS NOT NULL
GROUP BY ALL
