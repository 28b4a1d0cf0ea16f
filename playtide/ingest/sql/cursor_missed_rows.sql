WITH ${game_events},
polled AS (
    SELECT id, appid, arrival_ts,
           time_bucket(INTERVAL 10 SECOND, arrival_ts - INTERVAL 1 MICROSECOND) + INTERVAL 10 SECOND AS poll_ts
    FROM game_events
)
SELECT *, max(id) OVER (ORDER BY poll_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 10 SECOND PRECEDING)
          AS cursor_id
FROM polled QUALIFY cursor_id > id
