-- Every match with its patch, start and winner, each null if unknown.
SELECT
    * EXCLUDE (major, minor),
    major || '.' || minor AS patch,
    major * 1000 + minor AS patch_order,
    CASE WHEN game_creation >= 1 AND game_creation < 253402300800000 THEN game_creation END AS start_ms,
    CASE WHEN team_100_win = 1 THEN 100 WHEN team_100_win = 0 THEN 200 END AS winner
FROM (
    SELECT
        *,
        TRY_CAST(regexp_extract(game_version, '^([0-9]{1,3})\.[0-9]{1,3}(\.|$)', 1) AS INTEGER) AS major,
        TRY_CAST(regexp_extract(game_version, '^[0-9]{1,3}\.([0-9]{1,3})(\.|$)', 1) AS INTEGER) AS minor
    FROM match_info
)
