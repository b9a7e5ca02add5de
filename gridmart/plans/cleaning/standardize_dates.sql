SELECT column_name, raw_value, day AS parsed, strftime(day, '%d/%m/%Y') AS formatted,
    count(*) AS n_rows
FROM (
    SELECT 'data_adesao' AS column_name, data_adesao AS raw_value FROM clientes
    UNION ALL SELECT 'data_medicao', data_medicao FROM medicoes_energia
    UNION ALL SELECT 'data_ocorrencia', data_ocorrencia FROM ocorrencias_tecnicas
    UNION ALL SELECT 'data_perda', data_perda FROM perdas_energia
) LEFT JOIN texts ON raw = raw_value
GROUP BY ALL
