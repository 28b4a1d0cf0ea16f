WITH ${on_time_counts}, ${catalog},
busiest AS (
    SELECT * FROM on_time_counts
    QUALIFY row_number() OVER (PARTITION BY window_end, dataset ORDER BY n_events DESC, appid) <= 100
),
activity AS (SELECT window_end, appid, ${served_counters} FROM busiest GROUP BY window_end, appid)
SELECT activity.*, nombre_juego, genero, price::DOUBLE AS price, metacritic_score, pct_pos_total
FROM activity LEFT JOIN catalog USING (appid)
