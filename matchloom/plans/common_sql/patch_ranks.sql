-- The latest rank observation per player and patch.
SELECT *
FROM rank_observations
QUALIFY row_number() OVER (PARTITION BY puuid, patch ORDER BY recorded_at DESC NULLS LAST, id DESC) = 1
