-- The first readable delivery of each game.
-- uses: deliveries
SELECT *
FROM deliveries
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY delivery_id) = 1
