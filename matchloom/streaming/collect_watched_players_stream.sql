-- uses: deliveries, feed_entries
WITH watched AS (
    SELECT delivery_id, count(DISTINCT puuid)::INTEGER AS watched_players
    FROM feed_entries SEMI JOIN collection_progress USING (puuid)
    WHERE list_name = 'players'
    GROUP BY delivery_id
)
SELECT match_id, delivery_id, received_at, watched_players
FROM deliveries JOIN watched USING (delivery_id) ANTI JOIN match_info USING (match_id)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY delivery_id) = 1
