SELECT posicao, id_perda, strftime(data_c, '%d/%m/%Y') AS data_perda, estado_c AS estado,
    perda_tecnica_kwh, perda_nao_tecnica_kwh, id_estado
FROM distinct_losses
LEFT JOIN (SELECT DISTINCT estado_c, id_estado FROM extended_places WHERE base = 'built')
    USING (estado_c)
