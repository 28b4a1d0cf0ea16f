WITH ${player_events},
hourly AS (
    SELECT appid, date_trunc('hour', event_ts) AS hour_start, count(*) AS n_events
    FROM player_events WHERE appid IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT h.*, coalesce(sum(p.n_events), 0)::BIGINT AS prior_events
    FROM hourly h LEFT JOIN hourly p
      ON p.appid = h.appid AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR AND p.hour_start < h.hour_start
    GROUP BY ALL
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start
                           ORDER BY 24 * n_events - prior_events DESC, appid))::INTEGER AS place,
       appid, n_events, prior_events, n_events - prior_events / 24 AS excess
FROM compared WHERE hour_start >= DATE '2026-09-02' AND 24 * n_events > prior_events QUALIFY place <= 10
