${distinct_readings},
neighbours AS (
    SELECT *, lead(event_ts) OVER by_time AS next_ts,
           state IS NOT DISTINCT FROM lag(state) OVER by_time
               AND event_ts <= lag(event_ts) OVER by_time + INTERVAL 60 SECOND AS continues
    FROM distinct_readings WINDOW by_time AS (PARTITION BY servidor_id ORDER BY event_ts)
),
episodes AS (
    SELECT servidor_id, state, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_readings,
           max(cpu) AS peak_cpu, list(event_ts ORDER BY event_ts)[3] AS third_ts,
           last(next_ts ORDER BY event_ts) AS followed_at
    FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY servidor_id ORDER BY event_ts) AS episode
          FROM neighbours)
    GROUP BY servidor_id, episode, state
)
