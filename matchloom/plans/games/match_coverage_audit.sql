-- uses: matches, slot_rows
WITH steps AS (
    SELECT match_id, minute::BIGINT - lag(minute) OVER (PARTITION BY match_id ORDER BY minute) AS step
    FROM match_timeline
)
SELECT
    patch,
    region,
    count(*) AS games,
    count(*) FILTER (
        match_id IN (SELECT match_id FROM team_stats WHERE team_id = 100)
        AND match_id IN (SELECT match_id FROM team_stats WHERE team_id = 200)
    ) AS with_both_teams,
    count(*) FILTER (
        match_id IN (SELECT match_id FROM slot_rows GROUP BY match_id HAVING count(DISTINCT (team_id, role)) = 10)
    ) AS with_ten_slots,
    count(*) FILTER (match_id IN (SELECT match_id FROM steps)) AS with_timeline,
    count(*) FILTER (match_id IN (SELECT match_id FROM steps WHERE step > 1)) AS with_timeline_gaps,
    count(*) FILTER (match_id IN (SELECT match_id FROM match_events)) AS with_events
FROM matches
GROUP BY patch, region
