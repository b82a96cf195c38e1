SELECT
    kind, champion_id, role, other_champion_id, other_role, patch, region, tier,
    count(*) OVER pair AS versions, games_played, wins, wins / nullif(games_played, 0) AS winrate
FROM site_stats
WHERE (kind = 'matchup' OR (kind = 'synergy' AND other_role IS NOT NULL))
    AND champion_name IS NOT NULL
    AND role IS NOT NULL
    AND other_champion_id IS NOT NULL
    AND other_champion_name IS NOT NULL
WINDOW pair AS (PARTITION BY kind, champion_id, role, other_champion_id, other_role, patch, region, tier)
QUALIFY row_number() OVER (pair ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
