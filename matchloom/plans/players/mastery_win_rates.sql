-- uses: picks, latest_mastery
SELECT
    champion_id,
    CASE
        WHEN champion_points >= 100000 THEN 'high'
        WHEN champion_points >= 10000 THEN 'medium'
        WHEN champion_points IS NOT NULL THEN 'low'
        ELSE 'unknown'
    END AS mastery_band,
    count(*) AS games,
    avg(win) AS winrate
FROM picks LEFT JOIN latest_mastery USING (puuid, champion_id)
GROUP BY ALL
