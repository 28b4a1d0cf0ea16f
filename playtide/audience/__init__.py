"""Audience analytics for players and forum users: funnels, retention, reach and transitions between games."""
