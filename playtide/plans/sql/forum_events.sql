forum_events AS (
    SELECT * EXCLUDE (time_text, stated), coalesce(stated, arrival_ts) AS event_ts, stated IS NULL AS ts_parse_failed,
           event_ts::DATE AS day
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(arrival_ts)) AS arrival_ts), fecha_evento AS time_text,
                 ${iso_time} AS stated
          FROM eventos_foro)
)
