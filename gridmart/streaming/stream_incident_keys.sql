SELECT posicao, id_ocorrencia, f.cidade_c AS cidade, f.estado_c AS estado,
    id_cidade, id_estado, id_cidade_estado
FROM incident_rows f
JOIN extended_places p ON p.cidade_c = f.cidade_c AND p.estado_c IS NOT DISTINCT FROM f.estado_c
WHERE base = 'legacy'
