WITH ${on_time_counts}
SELECT * FROM on_time_counts
