-- uses: latest_ranks
SELECT
    puuid, tier AS current_tier, rank AS current_rank, lp AS current_lp,
    first_recorded_at AS first_seen_at, recorded_at AS last_updated_at
FROM latest_ranks
