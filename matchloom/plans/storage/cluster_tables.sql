WITH cells (table_name, column_name, cell_values) AS (
    SELECT 'match_info', 'game_creation', list(game_creation::VARCHAR) FROM match_info
    UNION ALL SELECT 'match_info', 'region', list(region) FROM match_info
    UNION ALL SELECT 'player_stats', 'champion_id', list(champion_id::VARCHAR) FROM player_stats
    UNION ALL SELECT 'player_stats', 'match_id', list(match_id) FROM player_stats
    UNION ALL SELECT 'player_stats', 'puuid', list(puuid) FROM player_stats
    UNION ALL SELECT 'team_stats', 'match_id', list(match_id) FROM team_stats
    UNION ALL SELECT 'match_timeline', 'match_id', list(match_id) FROM match_timeline
    UNION ALL SELECT 'match_events', 'match_id', list(match_id) FROM match_events
    UNION ALL SELECT 'match_events', 'event_type', list(event_type) FROM match_events
    UNION ALL SELECT 'mastery_updates', 'puuid', list(puuid) FROM mastery_updates
)
SELECT
    table_name,
    column_name,
    coalesce(len(cell_values), 0) AS row_count,
    coalesce(len(cell_values) - list_count(cell_values), 0) AS null_rows,
    coalesce(list_unique(cell_values), 0)::BIGINT AS distinct_keys,
    coalesce(list_max(map_values(list_histogram(cell_values))), 0)::BIGINT AS largest_key_rows
FROM cells
