-- The latest mastery row per player and champion.
SELECT *
FROM mastery_updates
QUALIFY row_number() OVER (PARTITION BY puuid, champion_id ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
