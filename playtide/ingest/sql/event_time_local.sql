WITH ${game_events}
SELECT id, event_ts, ts_parse_failed, day FROM game_events
