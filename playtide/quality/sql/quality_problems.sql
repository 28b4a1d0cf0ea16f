WITH ${check_reports}
SELECT run_ts, position::BIGINT AS position, problem FROM problems
