"""Data quality: the scheduled health check, its historical backfill, and feed profiling."""
