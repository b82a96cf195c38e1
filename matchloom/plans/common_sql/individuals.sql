-- The player rows whose puuid is known and not shared.
SELECT *
FROM player_stats
WHERE puuid IS NOT NULL
    AND puuid NOT IN (
        SELECT puuid FROM player_stats WHERE puuid IS NOT NULL GROUP BY puuid, match_id HAVING count(*) > 1
    )
