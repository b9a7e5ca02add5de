SELECT feed, id, CASE WHEN id IS NULL THEN 'null' ELSE 'repeated' END AS problem,
    count(*) AS n_rows, min(posicao) AS first_posicao, max(posicao) AS last_posicao
FROM (
    SELECT 'clientes' AS feed, id_cliente AS id, posicao FROM distinct_customers
    UNION ALL SELECT 'medicoes_energia', id_medicao, posicao FROM distinct_readings
    UNION ALL SELECT 'ocorrencias_tecnicas', id_ocorrencia, posicao FROM distinct_incidents
    UNION ALL SELECT 'perdas_energia', id_perda, posicao FROM distinct_losses
)
GROUP BY feed, id
HAVING id IS NULL OR count(*) > 1
