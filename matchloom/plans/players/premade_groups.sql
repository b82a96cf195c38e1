-- uses: teammates
WITH RECURSIVE regular AS (
    SELECT puuid_a, puuid_b FROM teammates GROUP BY ALL HAVING count(*) >= 3
),
links (puuid, other) AS (
    SELECT puuid_a, puuid_b FROM regular UNION ALL SELECT puuid_b, puuid_a FROM regular
),
reached (puuid, origin) AS (
    SELECT puuid, puuid FROM links GROUP BY puuid HAVING puuid < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (puuid) WHERE other > origin
)
SELECT puuid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY puuid
