WITH judged AS (
    SELECT *, CASE
        WHEN id_medicao IS NULL THEN 'null_id'
        WHEN data_medicao IS NOT NULL AND data_c IS NULL THEN 'bad_date'
        WHEN consumo_kwh IS NOT NULL AND consumo_c IS NULL THEN 'bad_amount'
        WHEN length(tipo_medicao) > 50 THEN 'too_long'
        WHEN id_cliente IS NOT NULL
            AND NOT EXISTS (FROM clientes c WHERE c.id_cliente = r.id_cliente)
            THEN 'unknown_customer'
        ELSE 'accepted'
    END AS verdict
    FROM reading_rows r
)
SELECT strftime(entrega, '%Y-%m') AS ano_mes, verdict, count(*) AS n_rows,
    coalesce(sum(consumo_c), 0)::DECIMAL(25, 2) AS total_kwh
FROM judged
GROUP BY ALL
