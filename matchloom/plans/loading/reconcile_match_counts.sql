-- uses: source_objects, stored_rows
WITH offered AS (
    SELECT table_name, row_json ->> '$.match_id' AS match_id, count(*) AS source_count
    FROM source_objects
    WHERE json_type(row_json, '$.match_id') = 'VARCHAR'
        AND table_name IN ('match_info', 'team_stats', 'player_stats', 'match_timeline', 'match_events')
    GROUP BY ALL
),
stored AS (
    SELECT table_name, match_id, count(*) AS found FROM stored_rows GROUP BY ALL
)
SELECT
    offered.*,
    coalesce(found, 0) AS stored_count,
    CASE WHEN found IS NULL THEN 'missing' WHEN found = source_count THEN 'ok' ELSE 'mismatch' END AS status
FROM offered LEFT JOIN stored USING (table_name, match_id)
