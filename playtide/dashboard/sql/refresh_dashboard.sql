WITH ${dashboard_series}
SELECT * FROM source_panels UNION ALL SELECT * FROM system_health UNION ALL SELECT * FROM average_cpu
