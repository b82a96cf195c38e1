-- uses: matches, first_events
WITH logged AS (
    SELECT DISTINCT match_id, unnest([100, 200]) AS credited FROM match_events
),
firsts AS (
    SELECT match_id, credited AS team_id, list(objective) AS took_first
    FROM logged LEFT JOIN first_events USING (match_id, credited)
    GROUP BY ALL
),
objectives AS (
    SELECT match_id, credited AS team_id, list(objective) AS took
    FROM logged LEFT JOIN credited_events USING (match_id, credited)
    GROUP BY ALL
)
SELECT
    id,
    match_id,
    team_id,
    CASE WHEN team_id = winner THEN 1 WHEN team_id = 300 - winner THEN 0 END AS win,
    list_contains(took_first, 'blood')::SMALLINT AS first_blood,
    list_contains(took_first, 'tower')::SMALLINT AS first_tower,
    list_contains(took_first, 'inhibitor')::SMALLINT AS first_inhibitor,
    list_contains(took_first, 'dragon')::SMALLINT AS first_dragon,
    list_contains(took_first, 'herald')::SMALLINT AS first_herald,
    list_contains(took_first, 'baron')::SMALLINT AS first_baron,
    len(list_filter(took, lambda kind: kind = 'dragon')) AS dragon_kills,
    len(list_filter(took, lambda kind: kind = 'baron')) AS baron_kills,
    len(list_filter(took, lambda kind: kind = 'tower')) AS tower_kills,
    len(list_filter(took, lambda kind: kind = 'inhibitor')) AS inhibitor_kills,
    len(list_filter(took, lambda kind: kind = 'herald')) AS herald_kills,
    COLUMNS('^ban_')
FROM team_stats
LEFT JOIN matches USING (match_id)
LEFT JOIN firsts USING (match_id, team_id)
LEFT JOIN objectives USING (match_id, team_id)
