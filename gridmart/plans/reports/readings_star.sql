WITH dated AS (
    SELECT *, CASE WHEN year(data_c) BETWEEN 2020 AND 2030 THEN data_c END AS day
    FROM current_readings
)
SELECT id_medicao, id_cliente, r.data_c AS data_medicao, consumo_c AS consumo_kwh, tipo_cliente,
    c.cidade_c AS cidade, c.estado_c AS estado, id_cidade * 100 + id_estado AS id_cidade_estado,
    strftime(day, '%Y-%m') AS ano_mes, quarter(day)::INT AS trimestre,
    isodow(day) IN (6, 7) AS eh_final_de_semana
FROM dated r
LEFT JOIN current_customers c USING (id_cliente)
LEFT JOIN built_places p ON p.cidade_c = c.cidade_c AND p.estado_c IS NOT DISTINCT FROM c.estado_c
