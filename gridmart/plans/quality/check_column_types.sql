WITH feeds AS (
    SELECT 'clientes' AS feed, * FROM clientes
    UNION ALL BY NAME SELECT 'medicoes_energia' AS feed, * FROM medicoes_energia
    UNION ALL BY NAME SELECT 'ocorrencias_tecnicas' AS feed, * FROM ocorrencias_tecnicas
    UNION ALL BY NAME SELECT 'perdas_energia' AS feed, * FROM perdas_energia
), cells AS (
    UNPIVOT feeds ON COLUMNS('^(nome_|cidade|estado|tipo_|data_|consumo_|tempo_|perda_)')
    INTO NAME column_name VALUE value
)
SELECT DISTINCT feed, posicao, column_name,
    CASE
        WHEN column_name LIKE 'data%' THEN CASE WHEN day IS NULL THEN 'not_a_date' END
        WHEN column_name LIKE '%kwh' OR column_name = 'tempo_reparo_h' THEN CASE
            WHEN numeral IS NULL THEN 'not_a_number'
            WHEN kwh IS NULL OR (hours IS NULL AND column_name = 'tempo_reparo_h') THEN 'overflow'
        END
        WHEN length(value) > CASE
            WHEN column_name = 'nome_cliente' THEN 255
            WHEN column_name IN ('tipo_cliente', 'tipo_medicao') THEN 50
            ELSE 100
        END THEN 'too_long'
    END AS problem,
    value
FROM cells LEFT JOIN texts ON raw = value
WHERE problem IS NOT NULL
