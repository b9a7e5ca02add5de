-- The cleaned feeds and the location dimension, which the other statements build on.
-- A column that ends in _c is the cleaned form of the raw column of that name.
WITH raw_texts AS (
    SELECT unnest([cidade, estado, tipo_cliente, data_adesao]) AS raw FROM clientes
    UNION SELECT unnest([data_medicao, consumo_kwh]) FROM medicoes_energia
    UNION SELECT unnest([data_ocorrencia, cidade, estado, tipo_ocorrencia, tempo_reparo_h])
    FROM ocorrencias_tecnicas
    UNION SELECT unnest([data_perda, estado, perda_tecnica_kwh, perda_nao_tecnica_kwh])
    FROM perdas_energia
    UNION SELECT unnest([cidade, estado, id_cidade, id_estado, id_cidade_estado])
    FROM dim_localidade_anterior
),
trimmed_texts AS (
    SELECT raw, regexp_replace(
        raw, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g') AS t
    FROM raw_texts
),
-- Every way in which a raw text can be read.
texts AS MATERIALIZED (
    SELECT raw,
        upper(replace(t, 'ß', 'SS')) AS label,
        coalesce(upper(replace(strip_accents(t), 'ß', 'SS')), '') AS city,
        CASE
            WHEN regexp_matches(t, '^0000|0000$') THEN NULL
            WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_strptime(regexp_extract(t, '^[\d-]+'), '%Y-%m-%d')
            WHEN regexp_full_match(t, '\d{4}/\d\d?/\d\d?') THEN try_strptime(t, '%Y/%m/%d')
            WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%d/%m/%Y')
        END::DATE AS day,
        CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)') THEN t END AS numeral,
        try_cast(numeral AS DECIMAL(15, 2)) AS kwh,
        try_cast(numeral AS DECIMAL(10, 2)) AS hours,
        CASE WHEN NOT regexp_matches(numeral, '\..*[1-9]') THEN try_cast(numeral AS BIGINT) END
            AS whole
    FROM trimmed_texts
),
untitled_names AS (
    SELECT raw, array_to_string(list_filter(
        regexp_extract_all(lower(coalesce(raw, '')), '[\pL\pN_]+|[^\pL\pN_]+'),
        lambda word: word NOT IN ('sr', 'sra', 'srta', 'dr', 'dra', 'prof', 'profª')), '') AS t
    FROM (SELECT DISTINCT nome_cliente AS raw FROM clientes)
),
names AS (
    SELECT raw, coalesce(array_to_string(list_transform(
        regexp_extract_all(regexp_replace(
            regexp_replace(strip_accents(t), '[^a-z0-9\s\pZ\x0b\x1c-\x1f\x85]', '', 'g'),
            '^[^a-z0-9]+|[^a-z0-9]+$', '', 'g'), '[a-z]+|[^a-z]+'),
        lambda word: upper(word[1]) || word[2:]), ''), '') AS name
    FROM untitled_names
),
customer_rows AS (
    SELECT f.*, n.name AS nome_c, c.city AS cidade_c, s.label AS estado_c, k.label AS tipo_c,
        d.day AS data_c
    FROM clientes f
    JOIN names n ON n.raw IS NOT DISTINCT FROM f.nome_cliente
    JOIN texts c ON c.raw IS NOT DISTINCT FROM f.cidade
    JOIN texts s ON s.raw IS NOT DISTINCT FROM f.estado
    JOIN texts k ON k.raw IS NOT DISTINCT FROM f.tipo_cliente
    JOIN texts d ON d.raw IS NOT DISTINCT FROM f.data_adesao
),
reading_rows AS (
    SELECT f.*, d.day AS data_c, a.kwh AS consumo_c
    FROM medicoes_energia f
    JOIN texts d ON d.raw IS NOT DISTINCT FROM f.data_medicao
    JOIN texts a ON a.raw IS NOT DISTINCT FROM f.consumo_kwh
),
incident_rows AS (
    SELECT f.*, d.day AS data_c, c.city AS cidade_c, s.label AS estado_c, k.label AS tipo_c,
        h.hours AS tempo_c
    FROM ocorrencias_tecnicas f
    JOIN texts d ON d.raw IS NOT DISTINCT FROM f.data_ocorrencia
    JOIN texts c ON c.raw IS NOT DISTINCT FROM f.cidade
    JOIN texts s ON s.raw IS NOT DISTINCT FROM f.estado
    JOIN texts k ON k.raw IS NOT DISTINCT FROM f.tipo_ocorrencia
    JOIN texts h ON h.raw IS NOT DISTINCT FROM f.tempo_reparo_h
),
loss_rows AS (
    SELECT f.*, d.day AS data_c, s.label AS estado_c, t.kwh AS tecnica_c, n.kwh AS nao_tecnica_c
    FROM perdas_energia f
    JOIN texts d ON d.raw IS NOT DISTINCT FROM f.data_perda
    JOIN texts s ON s.raw IS NOT DISTINCT FROM f.estado
    JOIN texts t ON t.raw IS NOT DISTINCT FROM f.perda_tecnica_kwh
    JOIN texts n ON n.raw IS NOT DISTINCT FROM f.perda_nao_tecnica_kwh
),
legacy_rows AS (
    SELECT f.posicao, c.city AS cidade_c, s.label AS estado_c, a.whole AS id_cidade,
        b.whole AS id_estado, k.whole AS id_cidade_estado
    FROM dim_localidade_anterior f
    JOIN texts c ON c.raw IS NOT DISTINCT FROM f.cidade
    JOIN texts s ON s.raw IS NOT DISTINCT FROM f.estado
    JOIN texts a ON a.raw IS NOT DISTINCT FROM f.id_cidade
    JOIN texts b ON b.raw IS NOT DISTINCT FROM f.id_estado
    JOIN texts k ON k.raw IS NOT DISTINCT FROM f.id_cidade_estado
),
-- The first of equal raw rows.
distinct_customers AS (
    FROM customer_rows QUALIFY row_number() OVER (
        PARTITION BY id_cliente, nome_cliente, cidade, estado, tipo_cliente, data_adesao
        ORDER BY posicao) = 1
),
distinct_readings AS (
    FROM reading_rows QUALIFY row_number() OVER (
        PARTITION BY id_medicao, id_cliente, data_medicao, consumo_kwh, tipo_medicao
        ORDER BY posicao) = 1
),
distinct_incidents AS (
    FROM incident_rows QUALIFY row_number() OVER (
        PARTITION BY id_ocorrencia, data_ocorrencia, cidade, estado, tipo_ocorrencia, tempo_reparo_h
        ORDER BY posicao) = 1
),
distinct_losses AS (
    FROM loss_rows QUALIFY row_number() OVER (
        PARTITION BY id_perda, data_perda, estado, perda_tecnica_kwh, perda_nao_tecnica_kwh
        ORDER BY posicao) = 1
),
-- The last version of each id.
current_customers AS (
    FROM customer_rows WHERE id_cliente IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY posicao DESC) = 1
),
current_readings AS (
    FROM reading_rows WHERE id_medicao IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_medicao ORDER BY posicao DESC) = 1
),
current_incidents AS (
    FROM incident_rows WHERE id_ocorrencia IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_ocorrencia ORDER BY posicao DESC) = 1
),
current_losses AS (
    FROM loss_rows WHERE id_perda IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_perda ORDER BY posicao DESC) = 1
),
labelled_readings AS (
    SELECT r.id_medicao, r.id_cliente, r.data_c, r.consumo_c, c.estado_c, c.tipo_c
    FROM current_readings r LEFT JOIN current_customers c USING (id_cliente)
),
-- The dimension as the customers build it.
built_places AS (
    SELECT cidade_c, estado_c, dense_rank() OVER (ORDER BY cidade_c) AS id_cidade,
        CASE WHEN estado_c IS NOT NULL THEN dense_rank() OVER (ORDER BY estado_c NULLS LAST) END
            AS id_estado
    FROM (SELECT DISTINCT cidade_c, estado_c FROM customer_rows)
),
incident_places AS (
    SELECT cidade_c, estado_c, min(posicao) AS posicao FROM incident_rows GROUP BY ALL
),
-- That dimension and the legacy one, each extended by the incidents.
base_rows AS (
    SELECT 'built' AS base, 0 AS posicao, *, id_cidade * 100 + id_estado AS id_cidade_estado
    FROM built_places
    UNION ALL BY NAME SELECT 'legacy' AS base, * FROM legacy_rows
),
added_places AS (
    SELECT p.*, row_number() OVER (PARTITION BY base ORDER BY posicao)
        + (SELECT coalesce(max(id_cidade), 0) FROM base_rows b WHERE b.base = p.base) AS id_cidade,
        (SELECT min(id_estado) FROM base_rows b WHERE b.base = p.base AND b.estado_c = p.estado_c)
            AS known_key
    FROM (SELECT unnest(['built', 'legacy']) AS base, * FROM incident_places) p
    WHERE NOT EXISTS (
        FROM base_rows b WHERE b.base = p.base AND b.cidade_c = p.cidade_c
            AND b.estado_c IS NOT DISTINCT FROM p.estado_c)
),
added_states AS (
    SELECT base, estado_c, row_number() OVER (PARTITION BY base ORDER BY min(posicao))
        + (SELECT coalesce(max(id_estado), 0) FROM base_rows b WHERE b.base = p.base) AS new_key
    FROM added_places p WHERE known_key IS NULL AND estado_c IS NOT NULL GROUP BY base, estado_c
),
extended_places AS (
    SELECT base, cidade_c, estado_c, id_cidade, id_estado, id_cidade_estado, false AS is_new
    FROM base_rows
    QUALIFY row_number() OVER (PARTITION BY base, cidade_c, estado_c ORDER BY posicao) = 1
    UNION ALL
    SELECT base, cidade_c, estado_c, id_cidade, coalesce(known_key, new_key),
        id_cidade * 100 + coalesce(known_key, new_key), true
    FROM added_places LEFT JOIN added_states USING (base, estado_c)
)
