"""End-to-end pipeline orchestration: ingestion, daily KPIs, activity merge and health check."""
