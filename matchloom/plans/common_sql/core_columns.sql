-- The columns of the core tables, with their place in the natural key and whether they are required.
WITH declared AS (
    SELECT 'match_info' AS table_name, column_name, column_type FROM (DESCRIBE match_info)
    UNION ALL SELECT 'team_stats', column_name, column_type FROM (DESCRIBE team_stats)
    UNION ALL SELECT 'player_stats', column_name, column_type FROM (DESCRIBE player_stats)
    UNION ALL SELECT 'match_timeline', column_name, column_type FROM (DESCRIBE match_timeline)
    UNION ALL SELECT 'match_events', column_name, column_type FROM (DESCRIBE match_events)
    UNION ALL SELECT 'collection_progress', column_name, column_type FROM (DESCRIBE collection_progress)
    UNION ALL SELECT 'patches', column_name, column_type FROM (DESCRIBE patches)
    UNION ALL SELECT 'summoners', unnest(['puuid', 'player_name', 'player_tagline']), 'VARCHAR'
    UNION ALL SELECT 'summoners', unnest(['current_tier', 'current_rank']), 'VARCHAR'
    UNION ALL SELECT 'summoners', unnest(['current_lp', 'total_games_tracked']), 'INTEGER'
    UNION ALL SELECT 'summoners', unnest(['first_seen_at', 'last_seen_at', 'last_updated_at']), 'TIMESTAMP'
    UNION ALL SELECT 'summoner_elo_history', 'id', 'BIGINT'
    UNION ALL SELECT 'summoner_elo_history', unnest(['puuid', 'patch', 'tier', 'rank']), 'VARCHAR'
    UNION ALL SELECT 'summoner_elo_history', 'lp', 'INTEGER'
    UNION ALL SELECT 'summoner_elo_history', 'recorded_at', 'TIMESTAMP'
),
rules (table_name, key_columns, required_columns) AS (
    VALUES
        ('match_info', ['match_id'], ['match_id']),
        ('team_stats', ['match_id', 'team_id'], ['match_id', 'team_id']),
        ('player_stats', ['match_id', 'team_id', 'position'], ['match_id', 'team_id', 'position', 'champion_id']),
        ('match_timeline', ['match_id', 'minute'], ['match_id', 'minute']),
        ('match_events', [], ['match_id', 'event_type', 'timestamp_ms']),
        ('collection_progress', ['puuid'], []),
        ('patches', ['patch'], ['patch']),
        ('summoners', ['puuid'], ['puuid']),
        ('summoner_elo_history', ['puuid', 'patch'], ['puuid', 'patch'])
)
SELECT
    declared.*,
    list_position(key_columns, column_name) AS key_place,
    list_contains(required_columns, column_name) AS required
FROM declared JOIN rules USING (table_name)
