WITH ${check_reports}
SELECT *, n_problems >= 2 AS failed FROM reports
