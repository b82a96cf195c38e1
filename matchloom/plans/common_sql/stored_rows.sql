-- One row per row of the core tables, with its natural key as a list of texts.
SELECT 'match_info' AS table_name, NULL::BIGINT AS id, match_id, [match_id] AS natural_key FROM match_info
UNION ALL SELECT 'team_stats', id, match_id, [match_id, team_id::VARCHAR] FROM team_stats
UNION ALL SELECT 'player_stats', id, match_id, [match_id, team_id::VARCHAR, position] FROM player_stats
UNION ALL SELECT 'match_timeline', id, match_id, [match_id, minute::VARCHAR] FROM match_timeline
UNION ALL SELECT 'match_events', id, match_id, NULL FROM match_events
UNION ALL SELECT 'collection_progress', id, NULL, [puuid] FROM collection_progress
UNION ALL SELECT 'patches', NULL, NULL, [patch] FROM patches
