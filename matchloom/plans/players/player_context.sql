-- uses: matches, latest_mastery, patch_ranks
SELECT player_stats.id, champion_level, champion_points, tier, rank, lp
FROM player_stats
LEFT JOIN matches USING (match_id)
LEFT JOIN latest_mastery USING (puuid, champion_id)
LEFT JOIN patch_ranks USING (puuid, patch)
