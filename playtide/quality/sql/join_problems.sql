WITH ${check_reports}
SELECT run_ts::DATE AS day, coalesce(string_agg(DISTINCT problem, '; ' ORDER BY problem), 'OK') AS report
FROM runs LEFT JOIN problems USING (run_ts) GROUP BY ALL
