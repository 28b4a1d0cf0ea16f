WITH ${log_records}
SELECT appid, day, list(ping_ms ORDER BY ping_ms) FROM log_records
WHERE appid IS NOT NULL AND ping_ms >= 0 GROUP BY ALL
