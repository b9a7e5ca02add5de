WITH months AS (
    SELECT id_cliente, date_trunc('month', data_c) AS read_in,
        lead(read_in) OVER (PARTITION BY id_cliente ORDER BY data_c) AS read_next
    FROM current_readings
    WHERE id_cliente IS NOT NULL AND year(data_c) BETWEEN 2020 AND 2030
)
SELECT id_cliente, strftime(read_in + INTERVAL 1 MONTH, '%Y-%m') AS first_month,
    strftime(read_next - INTERVAL 1 MONTH, '%Y-%m') AS last_month,
    date_diff('month', read_in, read_next)::INT - 1 AS n_months
FROM months
WHERE n_months > 0
