WITH ${check_reports}
SELECT * FROM reports
