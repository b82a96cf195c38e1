-- uses: bans
WITH cells (table_name, id, column_name, kind, named_id, name) AS (
    SELECT 'player_stats', id, 'champion_name', 'champion', champion_id, champion_name FROM player_stats
    UNION ALL SELECT 'player_stats', id, 'summoner_1_name', 'spell', summoner_1_id, summoner_1_name FROM player_stats
    UNION ALL SELECT 'player_stats', id, 'summoner_2_name', 'spell', summoner_2_id, summoner_2_name FROM player_stats
    UNION ALL SELECT 'team_stats', id, 'ban_' || ban_slot || '_name', 'champion', champion_id, champion_name FROM bans
),
usual AS (
    SELECT kind, named_id, name AS filled_name
    FROM cells
    WHERE name IS NOT NULL
    GROUP BY kind, named_id, name
    QUALIFY row_number() OVER (PARTITION BY kind, named_id ORDER BY count(*) DESC, name) = 1
)
SELECT table_name, id, column_name, filled_name FROM cells JOIN usual USING (kind, named_id) WHERE name IS NULL
