SELECT posicao, id_cliente, nome_c AS nome_cliente, f.cidade_c AS cidade, f.estado_c AS estado,
    tipo_cliente, strftime(data_c, '%d/%m/%Y') AS data_adesao, id_cidade, id_estado,
    id_cidade * 100 + id_estado AS id_cidade_estado
FROM distinct_customers f
JOIN built_places p ON p.cidade_c = f.cidade_c AND p.estado_c IS NOT DISTINCT FROM f.estado_c
