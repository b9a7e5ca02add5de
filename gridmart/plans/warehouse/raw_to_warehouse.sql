WITH checked_customers AS (
    SELECT 'clientes' AS table_name, posicao, id_cliente AS id,
        length(nome_c) > 255 OR length(tipo_cliente) > 50
            OR greatest(length(cidade_c), length(estado_c)) > 100 AS bad,
        false AS orphan, NULL::DECIMAL(25, 2) AS amount
    FROM distinct_customers
), checked AS (
    FROM checked_customers
    UNION ALL
    SELECT 'medicoes_energia', posicao, id_medicao,
        length(tipo_medicao) > 50 OR (consumo_kwh IS NOT NULL AND consumo_c IS NULL),
        id_cliente IS NOT NULL
            AND NOT EXISTS (FROM checked_customers c WHERE c.id = id_cliente AND bad IS NOT TRUE),
        consumo_c
    FROM distinct_readings
    UNION ALL
    SELECT 'ocorrencias_tecnicas', posicao, id_ocorrencia,
        greatest(length(cidade_c), length(estado_c), length(tipo_ocorrencia)) > 100
            OR (tempo_reparo_h IS NOT NULL AND tempo_c IS NULL),
        false, tempo_c
    FROM distinct_incidents
    UNION ALL
    SELECT 'perdas_energia', posicao, id_perda,
        length(estado_c) > 100 OR (perda_tecnica_kwh IS NOT NULL AND tecnica_c IS NULL)
            OR (perda_nao_tecnica_kwh IS NOT NULL AND nao_tecnica_c IS NULL),
        false, list_sum([tecnica_c, nao_tecnica_c])
    FROM distinct_losses
    UNION ALL
    SELECT 'dim_localidade', 0, row_number() OVER (),
        greatest(length(cidade_c), length(estado_c)) > 100, false, NULL
    FROM extended_places WHERE base = 'built'
), ruled AS (
    SELECT *, CASE
        WHEN bad THEN 'bad_value' WHEN id IS NULL THEN 'null_id' WHEN orphan THEN 'unknown_customer'
    END AS rule
    FROM checked
), judged AS (
    SELECT table_name, amount, coalesce(rule, CASE
        WHEN posicao > min(posicao) OVER (PARTITION BY table_name, id, rule) THEN 'repeated_id'
        ELSE 'loaded'
    END) AS outcome
    FROM ruled
), inputs (table_name, rows_raw) AS (
    SELECT 'clientes', count(*) FROM clientes
    UNION ALL SELECT 'medicoes_energia', count(*) FROM medicoes_energia
    UNION ALL SELECT 'ocorrencias_tecnicas', count(*) FROM ocorrencias_tecnicas
    UNION ALL SELECT 'perdas_energia', count(*) FROM perdas_energia
    UNION ALL SELECT 'dim_localidade', NULL
)
SELECT table_name, rows_raw, count(outcome) AS rows_clean,
    count(*) FILTER (outcome = 'bad_value') AS bad_value,
    count(*) FILTER (outcome = 'null_id') AS null_id,
    count(*) FILTER (outcome = 'unknown_customer') AS unknown_customer,
    count(*) FILTER (outcome = 'repeated_id') AS repeated_id,
    count(*) FILTER (outcome = 'loaded') AS rows_loaded,
    sum(amount) FILTER (outcome = 'loaded')::DECIMAL(25, 2) AS amount_total
FROM inputs LEFT JOIN judged USING (table_name)
GROUP BY ALL
