WITH ${distinct_readings}
SELECT servidor_id, event_ts, count(cpu) OVER recent AS n_valid, avg(cpu) OVER recent AS avg_cpu,
       max(cpu) OVER recent AS max_cpu
FROM distinct_readings
WINDOW recent AS (PARTITION BY servidor_id ORDER BY event_ts RANGE INTERVAL 5 MINUTE PRECEDING)
