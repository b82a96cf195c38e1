-- uses: matches
WITH games AS (
    SELECT id, puuid, epoch_ms(start_ms) AS started_at
    FROM player_stats JOIN matches USING (match_id)
    WHERE puuid IS NOT NULL AND start_ms IS NOT NULL
),
seen AS (
    SELECT *
    FROM rank_observations
    WHERE recorded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY puuid, recorded_at ORDER BY id DESC) = 1
)
SELECT
    games.id, seen.id AS observation_id, tier, rank, lp,
    (epoch_us(started_at) - epoch_us(recorded_at)) // 1000 AS age_ms
FROM games ASOF LEFT JOIN seen ON games.puuid = seen.puuid AND started_at >= recorded_at
