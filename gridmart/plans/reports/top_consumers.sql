WITH years AS (
    SELECT estado_c AS estado, year(data_c)::INT AS ano, id_cliente,
        sum(consumo_c)::DECIMAL(25, 2) AS total_kwh
    FROM labelled_readings
    WHERE estado_c IS NOT NULL AND data_c IS NOT NULL AND consumo_c IS NOT NULL
    GROUP BY ALL
)
SELECT estado, ano,
    row_number() OVER (PARTITION BY estado, ano ORDER BY total_kwh DESC, id_cliente)::INT AS rank,
    id_cliente, total_kwh,
    total_kwh::DOUBLE / nullif(sum(total_kwh) OVER (PARTITION BY estado, ano), 0) AS share
FROM years
QUALIFY rank <= 10
