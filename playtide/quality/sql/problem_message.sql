WITH ${check_reports}
SELECT problem, count(*) AS n_runs FROM problems GROUP BY problem
