-- Plain table files have never been laid out, so all of their rows are new.
SELECT table_name, row_count, row_count AS rewritten_rows, 1 AS runs
FROM (
    SELECT 'match_info' AS table_name, count(*) AS row_count FROM match_info
    UNION ALL SELECT 'team_stats', count(*) FROM team_stats
    UNION ALL SELECT 'player_stats', count(*) FROM player_stats
    UNION ALL SELECT 'match_timeline', count(*) FROM match_timeline
    UNION ALL SELECT 'match_events', count(*) FROM match_events
    UNION ALL SELECT 'mastery_updates', count(*) FROM mastery_updates
)
