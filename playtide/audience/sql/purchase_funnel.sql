WITH ${game_events},
step1 AS (
    SELECT *, min(event_ts) FILTER (evento = 'compra') OVER (PARTITION BY appid, ip_origen) AS bought
    FROM game_events WHERE appid IS NOT NULL AND ip_origen <> ''
),
step2 AS (
    SELECT *, min(event_ts) FILTER (evento = 'descarga' AND event_ts > bought)
              OVER (PARTITION BY appid, ip_origen) AS downloaded
    FROM step1
),
step3 AS (
    SELECT *, min(event_ts) FILTER (evento = 'jugada' AND event_ts > downloaded)
              OVER (PARTITION BY appid, ip_origen) AS played
    FROM step2
),
players AS (
    SELECT appid, ip_origen, bought, downloaded, played,
           min(event_ts) FILTER (evento = 'review' AND event_ts > played) AS reviewed
    FROM step3 WHERE bought IS NOT NULL GROUP BY ALL
)
SELECT appid, count(*) AS n_bought, count(downloaded) AS n_downloaded, count(played) AS n_played,
       count(reviewed) AS n_reviewed, avg((epoch_us(played) - epoch_us(bought)) / 1e6) AS avg_seconds_to_play
FROM players GROUP BY appid
