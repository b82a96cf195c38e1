-- uses: picks, feed_picks
WITH landed AS (
    SELECT
        champion_id,
        regexp_extract(game_version, '^([0-9]{1,3})\.([0-9]{1,3})(?:\.|$)', ['major', 'minor']) AS version,
        IF(team_id = 100, team_100_win, 1 - team_100_win) AS win
    FROM feed_picks JOIN first_deliveries USING (match_id) ANTI JOIN match_info USING (match_id)
    WHERE team_100_win IN (0, 1)
),
counted AS (
    SELECT champion_id, patch, win, false AS is_new FROM picks
    UNION ALL
    SELECT champion_id, TRY_CAST(version.major AS INTEGER) || '.' || TRY_CAST(version.minor AS INTEGER), win, true
    FROM landed
)
SELECT
    champion_id, patch, count(*) AS games_played, count(*) FILTER (is_new) AS new_games,
    sum(win)::BIGINT AS wins, avg(win) AS winrate
FROM counted
WHERE patch IS NOT NULL
GROUP BY ALL
