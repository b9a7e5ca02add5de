WITH months AS (
    SELECT id_cliente, date_trunc('month', data_c) AS start, sum(consumo_c) AS kwh
    FROM current_readings
    WHERE consumo_c IS NOT NULL
    GROUP BY ALL
)
SELECT m.id_cliente, strftime(m.start, '%Y-%m') AS ano_mes, m.kwh::DECIMAL(25, 2) AS total_kwh,
    sum(b.kwh)::DOUBLE / count(*) AS baseline_kwh, count(*)::INT AS baseline_months
FROM months m
JOIN months b ON b.id_cliente = m.id_cliente
    AND date_diff('month', b.start, m.start) BETWEEN 1 AND 6
GROUP BY m.id_cliente, m.start, m.kwh
HAVING count(*) >= 3 AND sum(b.kwh) > 0 AND m.kwh * 2 * count(*) < sum(b.kwh)
