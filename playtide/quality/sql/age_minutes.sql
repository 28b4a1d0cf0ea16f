WITH ${all_events}
SELECT dataset, ${age_minutes} AS antiguedad_min
FROM (SELECT dataset, max(event_ts) AS latest_ts, TIMESTAMP '2026-09-10 12:00' AS run_ts
      FROM datasets LEFT JOIN all_events USING (dataset) GROUP BY dataset)
