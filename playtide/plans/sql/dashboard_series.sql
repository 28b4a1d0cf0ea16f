${all_events},
hourly AS (SELECT *, date_trunc('hour', event_ts) AS hour_start FROM all_events),
source_panels AS (
    SELECT dataset AS panel, hour_start, category, count(*) AS n_events,
           count(*) / sum(count(*)) OVER (PARTITION BY dataset, hour_start) AS value
    FROM hourly GROUP BY dataset, hour_start, category
),
system_health AS (
    SELECT 'system_health' AS panel, hour_start, dataset AS category, count(*) AS n_events,
           avg(if(lower(estado_servidor) = 'online', 1, 0)) AS value
    FROM hourly WHERE dataset IN ('logs_servidor', 'sensores_servidores') GROUP BY dataset, hour_start
),
average_cpu AS (
    SELECT 'average_cpu' AS panel, hour_start, 'all' AS category, count(*) AS n_events, avg(uso_cpu_pct) AS value
    FROM hourly WHERE uso_cpu_pct BETWEEN 0 AND 100 GROUP BY hour_start
)
