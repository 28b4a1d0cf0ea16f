WITH ${check_reports}
SELECT run_ts, n_problems, n_problems >= 2 AS failed FROM reports
