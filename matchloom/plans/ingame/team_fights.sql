-- uses: credited_events
WITH paced AS (
    SELECT *, timestamp_ms::BIGINT - lag(timestamp_ms) OVER (PARTITION BY match_id ORDER BY timestamp_ms) AS pause
    FROM credited_events
    WHERE event_type = 'CHAMPION_KILL'
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 15000) OVER (PARTITION BY match_id ORDER BY timestamp_ms) AS fight FROM paced
)
SELECT
    match_id,
    min(timestamp_ms) AS start_ms,
    max(timestamp_ms) AS end_ms,
    count(*) AS kills,
    count(*) FILTER (killer_team_id = 100) AS team_100_kills,
    count(*) FILTER (killer_team_id = 200) AS team_200_kills,
    CASE WHEN team_100_kills > team_200_kills THEN 100 WHEN team_100_kills < team_200_kills THEN 200 END AS winner
FROM numbered
GROUP BY match_id, fight
HAVING count(*) >= 3
