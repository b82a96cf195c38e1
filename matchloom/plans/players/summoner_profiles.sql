-- uses: matches, latest_ranks
WITH played AS (
    SELECT * FROM player_stats JOIN matches USING (match_id) WHERE puuid IS NOT NULL
),
names AS (
    SELECT puuid, player_name, player_tagline
    FROM played
    WHERE player_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY start_ms DESC NULLS LAST, id DESC) = 1
),
careers AS (
    SELECT puuid, count(DISTINCT match_id) AS games, min(start_ms) AS first_ms, max(start_ms) AS last_ms
    FROM played
    GROUP BY puuid
)
SELECT
    puuid, player_name, player_tagline, tier AS current_tier, rank AS current_rank, lp AS current_lp,
    games AS total_games_tracked, epoch_ms(first_ms) AS first_seen_at, epoch_ms(last_ms) AS last_seen_at
FROM careers LEFT JOIN names USING (puuid) LEFT JOIN latest_ranks USING (puuid)
