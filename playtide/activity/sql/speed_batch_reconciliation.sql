WITH ${player_events},
counted AS (
    SELECT *, len([
        run FOR run IN generate_series(time_bucket(INTERVAL 5 MINUTE, arrival_ts), event_ts + INTERVAL 5 MINUTE,
                                       INTERVAL 5 MINUTE)
        IF run >= arrival_ts
    ]) AS times
    FROM player_events WHERE appid IS NOT NULL
)
SELECT dataset, appid, day, count(*) AS batch_count, sum(times)::BIGINT AS speed_count,
       count(*) FILTER (times = 0) AS n_never, count(*) FILTER (times > 1) AS n_several,
       speed_count - batch_count AS drift
FROM counted GROUP BY dataset, appid, day
