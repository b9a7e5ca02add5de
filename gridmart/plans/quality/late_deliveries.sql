SELECT feed, strftime(data_c, '%Y-%m') AS ano_mes,
    date_diff('month', data_c, entrega)::INT AS months_late, count(*) AS n_rows,
    sum(count(*)) OVER (PARTITION BY feed, ano_mes ORDER BY months_late)
        / sum(count(*)) OVER (PARTITION BY feed, ano_mes) AS share_arrived
FROM (
    SELECT 'medicoes_energia' AS feed, data_c, entrega FROM distinct_readings
    UNION ALL SELECT 'ocorrencias_tecnicas', data_c, entrega FROM distinct_incidents
    UNION ALL SELECT 'perdas_energia', data_c, entrega FROM distinct_losses
)
WHERE data_c IS NOT NULL
GROUP BY feed, ano_mes, months_late
