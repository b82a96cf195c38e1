-- uses: first_events
SELECT
    teams.match_id,
    side AS team_id,
    count(*) FILTER (objective = 'blood')::SMALLINT AS first_blood,
    count(*) FILTER (objective = 'tower')::SMALLINT AS first_tower,
    count(*) FILTER (objective = 'inhibitor')::SMALLINT AS first_inhibitor,
    count(*) FILTER (objective = 'dragon')::SMALLINT AS first_dragon,
    count(*) FILTER (objective = 'herald')::SMALLINT AS first_herald,
    count(*) FILTER (objective = 'baron')::SMALLINT AS first_baron
FROM (SELECT DISTINCT match_id, unnest([100, 200]) AS side FROM match_events) teams
LEFT JOIN first_events ON first_events.match_id = teams.match_id AND credited = side
GROUP BY teams.match_id, side
