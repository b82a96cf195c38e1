SELECT 'match_info' AS table_name, count(*) AS row_count, count(DISTINCT match_id) AS matches FROM match_info
UNION ALL SELECT 'team_stats', count(*), count(DISTINCT match_id) FROM team_stats
UNION ALL SELECT 'player_stats', count(*), count(DISTINCT match_id) FROM player_stats
UNION ALL SELECT 'match_timeline', count(*), count(DISTINCT match_id) FROM match_timeline
