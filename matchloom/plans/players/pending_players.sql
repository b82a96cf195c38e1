-- uses: matches
SELECT puuid, count(DISTINCT match_id) AS games, max(start_ms) AS last_game_creation
FROM player_stats LEFT JOIN matches USING (match_id) ANTI JOIN collection_progress USING (puuid)
WHERE puuid IS NOT NULL
GROUP BY puuid
