SELECT
    match_id,
    nullif(tidy, '') AS region,
    CASE WHEN game_duration > 20000 THEN game_duration // 1000 ELSE game_duration END AS game_duration,
    coalesce(old.game_duration > 20000 OR old.region = '' OR old.region != tidy, false) AS updated
FROM (
    SELECT *, translate(trim(region, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidy
    FROM match_info
) old
