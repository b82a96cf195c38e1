-- uses: picks
WITH placed AS (
    SELECT
        id, puuid, champion_id, win, start_ms,
        row_number() OVER (PARTITION BY puuid ORDER BY start_ms, id) AS place,
        rank() OVER (PARTITION BY puuid ORDER BY start_ms) AS instant_place
    FROM picks
    WHERE puuid IS NOT NULL AND start_ms IS NOT NULL
)
SELECT
    now.id,
    count(past.id)::INTEGER AS prior_games,
    count(*) FILTER (past.win = 1)::INTEGER AS prior_wins,
    count(*) FILTER (past.champion_id = now.champion_id)::INTEGER AS prior_champion_games,
    min(now.start_ms - past.start_ms) AS rest_ms
FROM (SELECT *, instant_place - unnest(range(1, 21)) AS wanted FROM placed) now
LEFT JOIN placed past ON past.puuid = now.puuid AND past.place = wanted
GROUP BY now.id
