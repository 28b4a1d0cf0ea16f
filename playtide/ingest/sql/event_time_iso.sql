WITH ${forum_events}
SELECT object_id, event_ts, ts_parse_failed, day FROM forum_events
