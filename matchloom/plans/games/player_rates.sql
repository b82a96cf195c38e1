SELECT
    id,
    (kills::BIGINT + assists) / CASE WHEN deaths = 0 THEN 1 ELSE deaths END AS kda,
    CASE WHEN game_duration >= 1 THEN gold_earned / (game_duration / 60) END AS gold_per_minute,
    CASE WHEN game_duration >= 1 THEN total_damage_to_champions / (game_duration / 60) END AS damage_per_minute
FROM player_stats LEFT JOIN match_info USING (match_id)
