SELECT 'matches_collected' AS stat_key, count(*)::VARCHAR AS stat_value FROM match_info
UNION ALL
SELECT 'players_processed', count(DISTINCT puuid)::VARCHAR FROM collection_progress
