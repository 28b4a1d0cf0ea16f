"""Data sinks. Every writer can be retried after a failure without losing or duplicating rows."""
