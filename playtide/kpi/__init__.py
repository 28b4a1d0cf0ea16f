"""Warehouse KPIs: the daily summary table and additional breakdowns of the same four measures."""
