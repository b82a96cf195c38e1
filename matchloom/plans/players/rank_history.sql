-- uses: patch_ranks
SELECT puuid, patch, tier, rank, lp, recorded_at, observations
FROM patch_ranks
JOIN (SELECT puuid, patch, count(DISTINCT id) AS observations FROM rank_observations GROUP BY ALL) USING (puuid, patch)
