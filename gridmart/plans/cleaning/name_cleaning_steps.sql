WITH stages AS (
    SELECT f.raw, coalesce(f.raw, '') AS filled, lower(filled) AS lowered,
        coalesce(t, '') AS untitled, strip_accents(untitled) AS unaccented,
        regexp_replace(unaccented, '[^a-z0-9\s\pZ\x0b\x1c-\x1f\x85]', '', 'g') AS plain,
        [f.raw, filled, lowered, untitled, unaccented, plain, lower(name), name] AS forms, copies
    FROM (SELECT nome_cliente AS raw, count(*) AS copies FROM clientes GROUP BY ALL) f
    JOIN untitled_names u ON u.raw IS NOT DISTINCT FROM f.raw
    JOIN names n ON n.raw IS NOT DISTINCT FROM f.raw
)
SELECT step_no,
    ['null_to_empty', 'lower_case', 'strip_honorifics', 'strip_accents',
        'strip_special_characters', 'trim', 'title_case'][step_no] AS step,
    count(*) AS n_names, sum(copies)::BIGINT AS n_rows, min(forms[step_no]) AS example_before,
    first(forms[step_no + 1] ORDER BY forms[step_no]) AS example_after
FROM (SELECT *, unnest(range(1, 8))::INT AS step_no FROM stages)
WHERE forms[step_no] IS DISTINCT FROM forms[step_no + 1]
GROUP BY step_no
