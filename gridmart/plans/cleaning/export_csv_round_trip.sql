SELECT posicao, id_cliente, nullif(nome_cliente, '') AS nome_cliente, nullif(cidade, '') AS cidade,
    nullif(estado, '') AS estado, nullif(tipo_cliente, '') AS tipo_cliente,
    nullif(data_adesao, '') AS data_adesao, entrega
FROM clientes
