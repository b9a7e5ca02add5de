SELECT tipo_c AS tipo_ocorrencia, numero_dia_semana,
    ['Segunda-Feira', 'Terça-Feira', 'Quarta-Feira', 'Quinta-Feira', 'Sexta-Feira', 'Sábado',
        'Domingo'][numero_dia_semana] AS nome_dia_semana,
    numero_dia_semana IN (6, 7) AS eh_final_de_semana, count(*) AS n_incidents,
    count(*) / sum(count(*)) OVER (PARTITION BY tipo_c) AS share,
    sum(tempo_c)::DOUBLE / count(tempo_c) AS mean_h
FROM (SELECT *, isodow(data_c)::INT AS numero_dia_semana FROM current_incidents)
WHERE year(data_c) BETWEEN 2020 AND 2030
GROUP BY tipo_c, numero_dia_semana
