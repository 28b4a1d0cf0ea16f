"""Structured Streaming jobs that keep serving tables up to date.

Most of them must count every event however late it arrives, so a watermark cannot bound the state store. They
keep their state in tables instead, and each batch appends only its changes (`sinks/deltas.py`).
"""
