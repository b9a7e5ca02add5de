SELECT f.cidade AS raw_cidade, f.estado AS raw_estado, cidade_c AS cidade, estado_c AS estado,
    count(*) AS n_rows, count(*) OVER (PARTITION BY cidade_c, estado_c) AS n_spellings
FROM (FROM customer_rows UNION ALL BY NAME FROM incident_rows) f
GROUP BY 1, 2, 3, 4
