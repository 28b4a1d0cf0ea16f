WITH ${window_counts}, ${catalog},
busiest AS (
    SELECT * FROM window_counts
    QUALIFY row_number() OVER (PARTITION BY window_end, dataset ORDER BY n_events DESC, appid) <= 100
),
activity AS (SELECT window_end, appid, ${served_counters} FROM busiest GROUP BY window_end, appid)
SELECT a.*, nombre_juego, genero, price::DOUBLE AS price, metacritic_score, pct_pos_total
FROM activity a LEFT JOIN catalog_entries c ON c.appid = a.appid AND epoch_us(load_ts) <= epoch_us(window_end)
QUALIFY row_number() OVER (PARTITION BY window_end, a.appid ORDER BY fact_id DESC) = 1
