"""Metrics for the dashboard panels."""
