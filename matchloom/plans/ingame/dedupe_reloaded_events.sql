-- uses: credited_events
SELECT id, match_id, event_type, timestamp_ms, floor(timestamp_ms / 60000)::INTEGER AS minute, copies
FROM credited_events
