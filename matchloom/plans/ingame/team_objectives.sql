-- uses: credited_events
SELECT
    match_id,
    side AS team_id,
    count(*) FILTER (credited = side AND objective = 'dragon') AS dragon_kills,
    count(*) FILTER (credited = side AND objective = 'baron') AS baron_kills,
    count(*) FILTER (credited = side AND objective = 'tower') AS tower_kills,
    count(*) FILTER (credited = side AND objective = 'inhibitor') AS inhibitor_kills,
    count(*) FILTER (credited = side AND objective = 'herald') AS herald_kills
FROM (SELECT *, unnest([100, 200]) AS side FROM credited_events)
GROUP BY match_id, side
