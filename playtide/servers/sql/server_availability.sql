WITH ${distinct_readings},
held AS (
    SELECT servidor_id, state, event_ts, unnest([day, day + 1]) AS on_day, until
    FROM (SELECT *, least(lead(event_ts) OVER (PARTITION BY servidor_id ORDER BY event_ts),
                          event_ts + INTERVAL 30 SECOND) AS until
          FROM distinct_readings)
),
covered AS (
    SELECT *, epoch_us(least(until, on_day + INTERVAL 1 DAY))
              - epoch_us(greatest(event_ts, on_day::TIMESTAMP)) AS micros
    FROM held
)
SELECT servidor_id, on_day AS day,
       sum(if(state = 'online', micros, 0)) / 1e6 AS online_s,
       sum(if(state = 'degradado', micros, 0)) / 1e6 AS degraded_s,
       sum(if(state = 'mantenimiento', micros, 0)) / 1e6 AS maintenance_s,
       sum(if(state IN ('online', 'degradado', 'mantenimiento'), 0, micros)) / 1e6 AS unknown_s,
       online_s / nullif(online_s + degraded_s, 0) AS availability
FROM covered WHERE micros > 0 GROUP BY servidor_id, on_day
