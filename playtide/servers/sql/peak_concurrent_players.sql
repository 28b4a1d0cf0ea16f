WITH ${distinct_readings},
kept AS (
    SELECT *, date_trunc('minute', event_ts) AS minute_start FROM distinct_readings
    WHERE appid IS NOT NULL AND jugadores_activos >= 0
    QUALIFY event_ts = max(event_ts) OVER (PARTITION BY servidor_id, minute_start)
),
per_minute AS (
    SELECT appid, day, minute_start, sum(jugadores_activos)::BIGINT AS players, count(*) AS servers
    FROM kept GROUP BY ALL
)
SELECT appid, day, max(players) AS peak_players, first(minute_start ORDER BY players DESC, minute_start) AS peak_minute,
       first(servers ORDER BY players DESC, minute_start) AS servers_at_peak, count(*)::INTEGER AS n_minutes,
       avg(players) AS avg_players
FROM per_minute GROUP BY ALL
