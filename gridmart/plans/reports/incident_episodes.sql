WITH marked AS (
    SELECT *, data_c - lag(data_c) OVER (PARTITION BY cidade_c, estado_c ORDER BY data_c) AS pause
    FROM current_incidents
    WHERE data_c IS NOT NULL AND estado_c IS NOT NULL AND cidade_c <> ''
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1) OVER (PARTITION BY cidade_c, estado_c ORDER BY data_c)
        AS episode
    FROM marked
)
SELECT cidade_c AS cidade, estado_c AS estado, min(data_c) AS first_day, max(data_c) AS last_day,
    count(*) AS n_incidents, coalesce(sum(tempo_c), 0)::DECIMAL(20, 2) AS total_h
FROM numbered
GROUP BY cidade_c, estado_c, episode
