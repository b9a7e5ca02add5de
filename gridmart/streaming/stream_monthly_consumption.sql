SELECT estado_c AS estado, strftime(data_c, '%Y-%m') AS ano_mes, count(*) AS n_readings,
    coalesce(sum(consumo_c), 0)::DECIMAL(25, 2) AS total_kwh
FROM labelled_readings
WHERE data_c IS NOT NULL
GROUP BY ALL
