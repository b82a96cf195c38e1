-- uses: first_deliveries, feed_entries
WITH added AS (
    SELECT DISTINCT delivery_id, list_name, team_id::VARCHAR AS row_key
    FROM feed_entries ANTI JOIN team_stats USING (match_id, team_id)
    WHERE list_name = 'teams' AND team_id IS NOT NULL
    UNION
    SELECT delivery_id, list_name, team_id || ' ' || position
    FROM feed_entries ANTI JOIN player_stats USING (match_id, team_id, position)
    WHERE list_name = 'players' AND team_id IS NOT NULL AND position IS NOT NULL AND champion_id IS NOT NULL
    UNION
    SELECT delivery_id, list_name, minute::VARCHAR
    FROM feed_entries ANTI JOIN match_timeline USING (match_id, minute)
    WHERE list_name = 'frames' AND minute IS NOT NULL
        AND team_id IN (100, 200) AND position IN ('top', 'jungle', 'mid', 'adc', 'support')
    UNION
    SELECT delivery_id, list_name, entry_no::VARCHAR
    FROM feed_entries
    WHERE list_name = 'events' AND event_type IS NOT NULL AND timestamp_ms IS NOT NULL
)
SELECT
    match_id, delivery_id, received_at AS collected_at, game_duration, team_100_win,
    count(*) FILTER (list_name = 'teams') AS team_rows,
    count(*) FILTER (list_name = 'players') AS player_rows,
    count(*) FILTER (list_name = 'frames') AS timeline_rows,
    count(*) FILTER (list_name = 'events') AS event_rows
FROM first_deliveries ANTI JOIN match_info USING (match_id) LEFT JOIN added USING (delivery_id)
GROUP BY ALL
