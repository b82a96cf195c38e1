-- uses: lanes
WITH records AS (
    SELECT
        role, enemy_champion_id AS champion_id, lanes.champion_id AS counter_champion_id,
        count(*) AS games, sum(win)::BIGINT AS counter_wins, (sum(win) + 10) / (count(*) + 20) AS score
    FROM lanes
    WHERE lanes.champion_id != enemy_champion_id
    GROUP BY ALL
)
SELECT
    role,
    champion_id,
    row_number() OVER (PARTITION BY role, champion_id ORDER BY score DESC, games DESC, counter_champion_id)::INTEGER
        AS place,
    counter_champion_id, games, counter_wins, score
FROM records
WHERE score > 0.5
QUALIFY place <= 3
