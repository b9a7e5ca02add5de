WITH places AS (
    SELECT cidade_c, estado_c, count(id_cliente) AS n_customers,
        count(id_ocorrencia) AS n_incidents, sum(tempo_c)::DOUBLE / count(tempo_c) AS mean_h,
        list(tempo_c ORDER BY tempo_c) FILTER (tempo_c IS NOT NULL) AS sorted
    FROM (FROM current_customers UNION ALL BY NAME FROM current_incidents)
    GROUP BY ALL
)
SELECT cidade_c AS cidade, estado_c AS estado, n_customers, n_incidents,
    1000 * n_incidents / nullif(n_customers, 0) AS per_thousand, mean_h,
    sorted[(len(sorted) + 1) // 2] AS median_h, sorted[(len(sorted) * 9 + 9) // 10] AS p90_h
FROM places
