-- uses: picks, bans
WITH facts AS (
    SELECT champion_id, patch, win, NULL AS banned_in FROM picks
    UNION ALL
    SELECT champion_id, patch, NULL, match_id FROM bans JOIN matches USING (match_id) WHERE winner IS NOT NULL
),
totals AS (
    SELECT patch, count(winner) AS patch_matches FROM matches GROUP BY patch
)
SELECT
    champion_id,
    patch,
    count(win) AS games_played,
    count(*) FILTER (win = 1) AS wins,
    count(DISTINCT banned_in) AS bans,
    avg(win) AS winrate,
    count(win) / patch_matches AS pickrate,
    count(DISTINCT banned_in) / patch_matches AS banrate
FROM facts JOIN totals USING (patch)
GROUP BY champion_id, patch, patch_matches
