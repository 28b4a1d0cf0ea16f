WITH ${dashboard_series}
SELECT * FROM system_health
