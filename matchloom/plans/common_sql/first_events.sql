-- The first event of each objective in each match that either team scored.
-- uses: credited_events
SELECT *
FROM credited_events
WHERE objective IS NOT NULL AND credited IN (100, 200)
QUALIFY row_number() OVER (PARTITION BY match_id, objective ORDER BY timestamp_ms, id) = 1
