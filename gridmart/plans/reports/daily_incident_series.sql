WITH taken AS (
    FROM current_incidents WHERE estado_c IS NOT NULL AND year(data_c) BETWEEN 2020 AND 2030
), days AS (
    SELECT estado_c, unnest(
        (SELECT generate_series(min(data_c), max(data_c), INTERVAL 1 DAY) FROM taken)
    )::DATE AS data_c
    FROM (SELECT DISTINCT estado_c FROM taken)
)
SELECT estado_c AS estado, data_c AS data, count(id_ocorrencia) AS n_incidents,
    coalesce(sum(tempo_c), 0)::DECIMAL(20, 2) AS total_h,
    sum(n_incidents) OVER (PARTITION BY estado_c ORDER BY data_c ROWS 6 PRECEDING)::BIGINT
        AS incidents_7d
FROM days LEFT JOIN taken USING (estado_c, data_c)
GROUP BY estado_c, data_c
