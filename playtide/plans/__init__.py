"""Logical plans shared across jobs: feed parsing, the game catalog and the KPI measures."""
