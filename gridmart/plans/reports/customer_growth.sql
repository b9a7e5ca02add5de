SELECT estado_c AS estado, tipo_c AS tipo_cliente, strftime(data_c, '%Y-%m') AS ano_mes,
    count(*) AS new_customers,
    sum(count(*)) OVER (PARTITION BY estado_c, tipo_c ORDER BY ano_mes)::BIGINT AS total_customers
FROM current_customers
WHERE data_c IS NOT NULL
GROUP BY estado_c, tipo_c, ano_mes
