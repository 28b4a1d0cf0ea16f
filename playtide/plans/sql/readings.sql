readings AS (
    SELECT *, event_ts::DATE AS day
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts) FROM sensores_servidores)
)
