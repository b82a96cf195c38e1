-- The outer join gives an empty table one row of nulls, which names its columns but is not counted.
WITH anchor AS (SELECT 1),
documents (table_name, counted, document) AS (
    SELECT 'match_info', match_id IS NOT NULL, to_json(t) FROM anchor LEFT JOIN match_info t ON true
    UNION ALL SELECT 'team_stats', id IS NOT NULL, to_json(t) FROM anchor LEFT JOIN team_stats t ON true
    UNION ALL SELECT 'player_stats', id IS NOT NULL, to_json(t) FROM anchor LEFT JOIN player_stats t ON true
    UNION ALL SELECT 'match_timeline', id IS NOT NULL, to_json(t) FROM anchor LEFT JOIN match_timeline t ON true
    UNION ALL SELECT 'match_events', id IS NOT NULL, to_json(t) FROM anchor LEFT JOIN match_events t ON true
    UNION ALL SELECT 'patches', patch IS NOT NULL, to_json(t) FROM anchor LEFT JOIN patches t ON true
    UNION ALL
    SELECT 'collection_progress', id IS NOT NULL, to_json(t) FROM anchor LEFT JOIN collection_progress t ON true
),
cells AS (
    SELECT
        table_name,
        counted,
        unnest(json_keys(document)) AS column_name,
        generate_subscripts(json_keys(document), 1)::INTEGER AS ordinal,
        unnest(json_extract_string(document, '$.*')) AS text
    FROM documents
)
SELECT
    table_name,
    column_name,
    ordinal,
    count(*) FILTER (counted) AS row_count,
    count(*) FILTER (counted AND text IS NULL) AS null_count,
    count(*) FILTER (text = '') AS empty_count
FROM cells
GROUP BY ALL
