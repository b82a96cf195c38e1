-- uses: slot_picks
WITH records AS (
    SELECT patch, role, champion_id, count(*) AS games, sum(win)::BIGINT AS wins, (wins + 10) / (games + 20) AS score
    FROM slot_picks
    WHERE patch IS NOT NULL
    GROUP BY patch, role, champion_id
)
SELECT
    patch,
    role,
    row_number() OVER (PARTITION BY patch, role ORDER BY score DESC, games DESC, champion_id)::INTEGER AS place,
    champion_id, games, wins, score
FROM records
QUALIFY place <= 5
