-- uses: source_verdicts
WITH filled AS (
    SELECT
        row_no,
        map_concat(
            MAP {
                'queue_id': '420',
                'team_100_early_surrendered': '0',
                'team_200_early_surrendered': '0',
                'collected_at': '2026-03-01 00:00:00'
            },
            cells
        ) AS cells
    FROM source_verdicts
    WHERE table_name = 'match_info' AND inserted
)
SELECT
    cells['match_id'] AS match_id,
    row_no,
    cells['game_creation']::BIGINT AS game_creation,
    cells['game_duration']::INTEGER AS game_duration,
    cells['game_version'] AS game_version,
    cells['queue_id']::INTEGER AS queue_id,
    cells['map_id']::INTEGER AS map_id,
    cells['game_mode'] AS game_mode,
    cells['game_type'] AS game_type,
    cells['team_100_win']::SMALLINT AS team_100_win,
    cells['team_100_early_surrendered']::SMALLINT AS team_100_early_surrendered,
    cells['team_200_early_surrendered']::SMALLINT AS team_200_early_surrendered,
    cells['collected_at']::TIMESTAMP AS collected_at,
    cells['region'] AS region,
    cells['source_elo'] AS source_elo
FROM filled
