-- The player rows of both teams in decided matches.
-- uses: matches
SELECT *, (team_id = winner)::INTEGER AS win
FROM player_stats JOIN matches USING (match_id)
WHERE team_id IN (100, 200) AND winner IS NOT NULL
