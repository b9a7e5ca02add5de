SELECT posicao, id_ocorrencia, strftime(data_c, '%d/%m/%Y') AS data_ocorrencia,
    f.cidade_c AS cidade, f.estado_c AS estado, tipo_ocorrencia, tempo_reparo_h,
    id_cidade, id_estado, id_cidade_estado
FROM distinct_incidents f
JOIN extended_places p ON p.cidade_c = f.cidade_c AND p.estado_c IS NOT DISTINCT FROM f.estado_c
WHERE base = 'built'
