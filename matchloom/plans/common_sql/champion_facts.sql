-- Every pick, ban, ordered pair of allies and lane matchup of any match, with the team whose result it shares.
-- uses: slot_rows, bans
WITH filled AS (
    SELECT * FROM slot_rows QUALIFY id = min(id) OVER (PARTITION BY match_id, team_id, role)
)
SELECT
    own.match_id,
    own.team_id,
    CASE WHEN own.team_id = other.team_id THEN 'synergy' ELSE 'matchup' END AS kind,
    own.champion_id,
    own.role,
    other.champion_id AS other_champion_id,
    other.role AS other_role
FROM filled own
JOIN filled other ON own.match_id = other.match_id AND (own.team_id = other.team_id) != (own.role = other.role)
UNION ALL BY NAME
SELECT match_id, team_id, 'pick' AS kind, champion_id FROM player_stats WHERE team_id IN (100, 200)
UNION ALL BY NAME
SELECT DISTINCT match_id, 'ban' AS kind, champion_id FROM bans
