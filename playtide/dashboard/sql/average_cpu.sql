WITH ${dashboard_series}
SELECT * FROM average_cpu
