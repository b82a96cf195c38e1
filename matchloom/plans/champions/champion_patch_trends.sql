-- uses: picks
WITH rates AS (
    SELECT champion_id, patch, patch_order, count(*) AS games, avg(win) AS winrate
    FROM picks
    WHERE patch IS NOT NULL
    GROUP BY ALL
),
succession AS (
    SELECT patch, lag(patch) OVER (ORDER BY patch_order) AS previous_patch FROM rates GROUP BY patch, patch_order
)
SELECT
    now.champion_id, now.patch, previous_patch, now.games, coalesce(earlier.games, 0) AS previous_games,
    now.winrate, now.winrate - earlier.winrate AS winrate_change
FROM rates now
JOIN succession USING (patch)
LEFT JOIN rates earlier ON earlier.champion_id = now.champion_id AND earlier.patch = previous_patch
