WITH ${dashboard_series}
SELECT * FROM source_panels
