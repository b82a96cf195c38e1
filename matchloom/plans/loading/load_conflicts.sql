-- uses: source_verdicts
WITH stored AS (
    SELECT [match_id] AS natural_key, to_json(match_info) AS cells FROM match_info
    UNION ALL
    SELECT [match_id, team_id::VARCHAR, position], to_json(player_stats) FROM player_stats
),
skipped AS (
    SELECT
        loser.*,
        coalesce(
            stored.cells::MAP(VARCHAR, VARCHAR),
            map_concat(
                MAP {
                    'queue_id': '420',
                    'team_100_early_surrendered': '0',
                    'team_200_early_surrendered': '0',
                    'collected_at': '2026-03-01 00:00:00',
                    'enemy_champion_immobilizations': '0'
                },
                earliest.cells
            )
        ) AS winning_cells
    FROM source_verdicts loser
    JOIN source_verdicts earliest ON earliest.row_no = loser.first_row_no
    LEFT JOIN stored ON stored.natural_key = loser.natural_key
    WHERE loser.table_name IN ('match_info', 'player_stats') AND loser.reason IS NULL AND NOT loser.inserted
)
SELECT
    row_no,
    table_name,
    cells['match_id'] AS match_id,
    CASE WHEN NOT key_is_stored THEN first_row_no END AS winner_row_no,
    len(
        list_filter(map_keys(cells), lambda name: name != 'id' AND cells[name] IS DISTINCT FROM winning_cells[name])
    )::INTEGER AS differing_columns
FROM skipped
