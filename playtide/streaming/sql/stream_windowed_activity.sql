WITH ${window_counts}
SELECT * FROM window_counts
