WITH ${all_events},
lags AS (
    SELECT dataset, date_trunc('hour', arrival_ts) AS hour_start,
           (epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6 AS lag
    FROM all_events WHERE type IS NOT NULL AND NOT ts_parse_failed
),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY dataset, hour_start ORDER BY lag)
              // count(*) OVER (PARTITION BY dataset, hour_start) AS percent_reached
    FROM lags
)
SELECT dataset, hour_start, count(*) AS n_events, count(*) FILTER (lag < 0) AS n_early,
       count(*) FILTER (lag > 300) AS n_late, min(lag) FILTER (percent_reached >= 50) AS p50_s,
       min(lag) FILTER (percent_reached >= 95) AS p95_s, min(lag) FILTER (percent_reached >= 99) AS p99_s,
       max(lag) AS max_s
FROM ranked GROUP BY ALL
