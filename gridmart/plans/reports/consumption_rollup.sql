SELECT ['quarter', 'semester', 'year', 'all'][bit_count(grouping(ano, semestre, trimestre)) + 1]
        AS period,
    grouping(estado_c) = 1 AS all_states, estado_c AS estado, ano, semestre, trimestre,
    count(*) AS n_readings, coalesce(sum(consumo_c), 0)::DECIMAL(25, 2) AS total_kwh
FROM (
    SELECT *, year(data_c)::INT AS ano, CASE WHEN month(data_c) <= 6 THEN 1 ELSE 2 END AS semestre,
        quarter(data_c)::INT AS trimestre
    FROM labelled_readings
)
WHERE ano BETWEEN 2020 AND 2030
GROUP BY ROLLUP (estado_c), ROLLUP (ano, semestre, trimestre)
HAVING count(*) > 0
