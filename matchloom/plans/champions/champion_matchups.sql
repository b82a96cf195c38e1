-- uses: lanes
SELECT
    champion_id, enemy_champion_id, role, patch, region, source_elo AS tier,
    count(*) AS games_played, sum(win)::BIGINT AS wins, avg(win) AS winrate,
    avg(gold_earned::BIGINT - enemy_gold) AS gold_diff, avg(kills::BIGINT - enemy_kills) AS kill_diff
FROM lanes
WHERE patch IS NOT NULL
GROUP BY ALL
