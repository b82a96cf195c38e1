-- uses: deliveries
SELECT
    received_at::DATE AS received_day,
    count(*) AS deliveries,
    count(*) FILTER (match_id IS NULL) AS unreadable,
    count(DISTINCT match_id) AS games,
    count(match_id) FILTER (
        CASE
            WHEN game_creation >= 1 AND game_creation < 253402300800000
                THEN received_at > epoch_ms(game_creation) + INTERVAL 24 HOURS
        END
    ) AS late
FROM deliveries
GROUP BY ALL
