WITH ${readings}
SELECT servidor_id,
       CASE WHEN appid IS NULL THEN 'no_appid'
            WHEN isnan(uso_cpu_pct) OR uso_cpu_pct NOT BETWEEN 0 AND 100 THEN 'bad_cpu'
            WHEN jugadores_activos < 0 OR latencia_ms < 0 THEN 'negative_measure'
            ELSE 'stored' END AS outcome,
       DATE '2026-09-10' AS load_date, count(*) AS n_readings, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM readings GROUP BY ALL
