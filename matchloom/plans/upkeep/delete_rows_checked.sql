-- uses: stored_rows
WITH games AS (
    SELECT
        coalesce(game_duration < 300, false) AS remake,
        match_id NOT IN (SELECT match_id FROM player_stats) AS unplayed,
        match_id IN (SELECT match_id FROM stored_rows WHERE table_name != 'match_info' AND match_id IS NOT NULL)
            AS has_children
    FROM match_info
),
attempts (delete_no, table_name, matched_rows, blocked_rows, rows_before) AS (
    SELECT 1, 'match_info', count(*) FILTER (remake), count(*) FILTER (remake AND has_children), count(*) FROM games
    UNION ALL
    SELECT 2, 'match_info', count(*) FILTER (unplayed), count(*) FILTER (unplayed AND has_children), count(*)
    FROM games
    WHERE NOT remake OR EXISTS (SELECT 1 FROM games WHERE remake AND has_children)
    UNION ALL
    SELECT 3, 'match_events', count(*) FILTER (killer_team_id NOT IN (100, 200)), 0, count(*) FROM match_events
)
SELECT
    * EXCLUDE (rows_before),
    blocked_rows = 0 AS applied,
    rows_before - IF(applied, matched_rows, 0) AS rows_after
FROM attempts
