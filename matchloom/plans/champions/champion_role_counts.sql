-- uses: picks
SELECT
    champion_id,
    patch,
    count(*) FILTER (position = 'top') AS top_games,
    count(*) FILTER (position = 'jungle') AS jungle_games,
    count(*) FILTER (position = 'mid') AS mid_games,
    count(*) FILTER (position = 'adc') AS adc_games,
    count(*) FILTER (position = 'support') AS support_games,
    count(*) - top_games - jungle_games - mid_games - adc_games - support_games AS other_games
FROM picks
WHERE patch IS NOT NULL
GROUP BY champion_id, patch
