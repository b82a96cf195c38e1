-- uses: picks
WITH own AS (
    SELECT champion_id, patch, count(*) AS games, avg(win) AS winrate FROM picks WHERE patch IS NOT NULL GROUP BY ALL
),
site AS (
    SELECT *
    FROM site_stats
    WHERE kind = 'champion' AND patch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY champion_id, patch ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
)
SELECT
    champion_id, patch, coalesce(games, 0) AS games_played, winrate,
    site_winrate, site_pickrate, site_banrate, site_grade, updated_at AS site_updated_at
FROM own FULL JOIN site USING (champion_id, patch)
