-- Every event once, with its objective and the team that is credited with it.
SELECT
    *,
    CASE
        WHEN killer_team_id IS NOT NULL THEN killer_team_id
        WHEN event_type = 'BUILDING_KILL' AND team_id = 100 THEN 200
        WHEN event_type = 'BUILDING_KILL' AND team_id = 200 THEN 100
    END AS credited,
    CASE
        WHEN event_type = 'CHAMPION_KILL' THEN 'blood'
        WHEN event_type = 'BUILDING_KILL' AND building_type = 'TOWER' THEN 'tower'
        WHEN event_type = 'BUILDING_KILL' AND building_type = 'INHIBITOR' THEN 'inhibitor'
        WHEN event_type = 'MONSTER_KILL' AND monster_type = 'DRAGON' THEN 'dragon'
        WHEN event_type = 'MONSTER_KILL' AND monster_type = 'HERALD' THEN 'herald'
        WHEN event_type = 'MONSTER_KILL' AND monster_type = 'BARON' THEN 'baron'
    END AS objective
FROM (SELECT * EXCLUDE (id), min(id) AS id, count(*) AS copies FROM match_events GROUP BY ALL)
