WITH loads AS (
    SELECT appid, make_timestamp(epoch_us(load_ts)) AS loaded, price
    FROM fact_juego_metricas JOIN dim_juego USING (juego_key) WHERE appid IS NOT NULL
    QUALIFY fact_id = max(fact_id) OVER (PARTITION BY appid, load_ts)
),
changes AS (
    SELECT *, row_number() OVER by_load = 1 OR price IS DISTINCT FROM lag(price) OVER by_load AS changed
    FROM loads WINDOW by_load AS (PARTITION BY appid ORDER BY loaded)
),
periods AS (
    SELECT appid, version, price, min(loaded) AS valid_from, count(*) AS n_loads
    FROM (SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY appid ORDER BY loaded))::INTEGER AS version FROM changes)
    GROUP BY ALL
)
SELECT appid, version, price, valid_from, lead(valid_from) OVER (PARTITION BY appid ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current, n_loads
FROM periods
