-- uses: matches, bans
WITH teams AS (
    SELECT t.match_id, t.team_id, count(champion_id)::INTEGER AS team_bans
    FROM team_stats t LEFT JOIN bans USING (id)
    GROUP BY ALL
)
SELECT
    id, match_id, team_id, position, champion_id, puuid, patch, region, source_elo, game_duration,
    CASE WHEN team_id = winner THEN 1 WHEN team_id = 300 - winner THEN 0 END AS win,
    team_bans
FROM player_stats JOIN matches USING (match_id) LEFT JOIN teams USING (match_id, team_id)
