-- uses: slot_picks
SELECT
    own.champion_id, own.role, ally.champion_id AS ally_champion_id, ally.role AS ally_role,
    own.patch, own.region, own.source_elo AS tier,
    count(*) AS games_played, sum(own.win)::BIGINT AS wins, avg(own.win) AS winrate
FROM slot_picks own JOIN slot_picks ally USING (match_id, team_id)
WHERE own.role != ally.role AND own.patch IS NOT NULL
GROUP BY ALL
