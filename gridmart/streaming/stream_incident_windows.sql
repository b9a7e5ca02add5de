SELECT estado_c AS estado, data_c - days_back::INT AS window_start,
    count(*) FILTER (entrega - data_c <= 30) AS n_reports,
    count(*) FILTER (entrega - data_c > 30) AS n_late
FROM (SELECT *, unnest(range(7)) AS days_back FROM incident_rows)
WHERE estado_c IS NOT NULL AND data_c <= entrega
GROUP BY ALL
