WITH chosen AS (
    SELECT *
    FROM match_info
    WHERE region = 'kr'
        AND game_creation >= epoch_ms(TIMESTAMP '2025-06-01')
        AND game_creation < epoch_ms(TIMESTAMP '2025-09-01')
),
joined AS (
    SELECT *, row_number() OVER (PARTITION BY match_id) = 1 AS stands_for_match
    FROM chosen LEFT JOIN player_stats USING (match_id)
)
SELECT
    source_elo,
    count(DISTINCT match_id) AS games,
    count(id) AS player_rows,
    count(DISTINCT puuid) AS players,
    avg(game_duration) FILTER (stands_for_match) AS mean_duration
FROM joined
GROUP BY source_elo
