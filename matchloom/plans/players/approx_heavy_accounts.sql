-- uses: matches
SELECT patch, puuid, sum(count(*)) OVER (PARTITION BY patch)::BIGINT AS patch_rows, count(*) AS estimated_rows
FROM player_stats JOIN matches USING (match_id)
WHERE puuid IS NOT NULL AND patch IS NOT NULL
GROUP BY patch, puuid
QUALIFY estimated_rows * 500 >= patch_rows
