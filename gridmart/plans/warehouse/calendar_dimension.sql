SELECT data, year(data)::INT AS ano, month(data)::INT AS mes, day(data)::INT AS dia,
    ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][mes] AS nome_mes,
    nome_mes[:3] AS nome_mes_abrev, quarter(data)::INT AS trimestre, (mes + 5) // 6 AS semestre,
    ['Segunda-Feira', 'Terça-Feira', 'Quarta-Feira', 'Quinta-Feira', 'Sexta-Feira', 'Sábado',
        'Domingo'][isodow(data)] AS nome_dia_semana,
    nome_dia_semana[:3] AS nome_dia_semana_abrev, isodow(data)::INT AS numero_dia_semana,
    numero_dia_semana > 5 AS eh_final_de_semana, strftime(data, '%Y-%m') AS ano_mes,
    (SELECT count(*) FROM customer_rows WHERE data_c = data) AS n_clientes,
    (SELECT count(*) FROM reading_rows WHERE data_c = data) AS n_medicoes_energia,
    (SELECT count(*) FROM incident_rows WHERE data_c = data) AS n_ocorrencias_tecnicas,
    (SELECT count(*) FROM loss_rows WHERE data_c = data) AS n_perdas_energia
FROM (
    SELECT generate_series::DATE AS data
    FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)
)
