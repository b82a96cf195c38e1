-- The latest rank observation per player, with the time of their first.
SELECT *, min(recorded_at) OVER (PARTITION BY puuid) AS first_recorded_at
FROM rank_observations
QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY recorded_at DESC NULLS LAST, id DESC) = 1
