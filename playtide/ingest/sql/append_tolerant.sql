SELECT CASE WHEN appid IS NULL THEN 'no_appid'
            WHEN isnan(uso_cpu_pct) OR uso_cpu_pct NOT BETWEEN 0 AND 100 THEN 'bad_cpu'
            WHEN jugadores_activos < 0 OR latencia_ms < 0 THEN 'negative_measure'
            ELSE 'stored' END AS outcome,
       count(*) AS n_readings
FROM sensores_servidores GROUP BY ALL
