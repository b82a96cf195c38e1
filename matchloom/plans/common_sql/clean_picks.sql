-- The ten picks of every game that is fit for modelling.
-- uses: slot_picks
SELECT *
FROM slot_picks
WHERE queue_id = 420
    AND game_duration >= 300
    AND team_100_early_surrendered IS DISTINCT FROM 1
    AND team_200_early_surrendered IS DISTINCT FROM 1
QUALIFY count(*) OVER (PARTITION BY match_id) = 10
