SELECT
    id,
    (kills::BIGINT + assists) / nullif(sum(kills) OVER team, 0) AS kill_participation,
    total_damage_to_champions / nullif(sum(total_damage_to_champions) OVER team, 0) AS team_damage_percentage,
    total_damage_taken / nullif(sum(total_damage_taken) OVER team, 0) AS damage_taken_percentage
FROM player_stats
WINDOW team AS (PARTITION BY match_id, team_id)
