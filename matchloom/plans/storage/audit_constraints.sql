-- uses: stored_rows
WITH rules AS (
    SELECT table_name, unnest(names) AS rule
    FROM (
        VALUES
            ('match_info', ['required', 'natural_key']),
            ('team_stats', ['required', 'unique_id', 'natural_key', 'parent']),
            ('player_stats', ['required', 'unique_id', 'natural_key', 'parent']),
            ('match_timeline', ['required', 'unique_id', 'natural_key', 'parent']),
            ('match_events', ['required', 'unique_id', 'parent']),
            ('collection_progress', ['required', 'unique_id', 'natural_key']),
            ('patches', ['required', 'natural_key'])
    ) declared(table_name, names)
),
broken (table_name, rule) AS (
    SELECT table_name, 'unique_id'
    FROM stored_rows
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id) > 1
    UNION ALL
    SELECT table_name, 'natural_key'
    FROM stored_rows
    WHERE list_count(natural_key) = len(natural_key)
    QUALIFY row_number() OVER (PARTITION BY table_name, natural_key) > 1
    UNION ALL SELECT table_name, 'parent' FROM stored_rows ANTI JOIN match_info USING (match_id)
    UNION ALL SELECT 'match_info', 'required' FROM match_info WHERE match_id IS NULL
    UNION ALL SELECT 'team_stats', 'required' FROM team_stats WHERE match_id || team_id IS NULL
    UNION ALL SELECT 'match_timeline', 'required' FROM match_timeline WHERE match_id || minute IS NULL
    UNION ALL SELECT 'match_events', 'required' FROM match_events WHERE match_id || event_type || timestamp_ms IS NULL
    UNION ALL SELECT 'patches', 'required' FROM patches WHERE patch IS NULL
    UNION ALL
    SELECT 'player_stats', 'required' FROM player_stats WHERE match_id || team_id || position || champion_id IS NULL
)
SELECT table_name, rule, count(broken.rule) AS violations
FROM rules LEFT JOIN broken USING (table_name, rule)
GROUP BY ALL
