-- Each slot pick with its lane opponent.
-- uses: slot_picks
SELECT own.*, enemy.champion_id AS enemy_champion_id, enemy.gold_earned AS enemy_gold, enemy.kills AS enemy_kills
FROM slot_picks own
JOIN slot_picks enemy ON own.match_id = enemy.match_id AND own.role = enemy.role AND own.team_id != enemy.team_id
