-- The first player entry with a champion per team and position, from each game's first delivery.
-- uses: feed_entries, first_deliveries
SELECT match_id, team_id, position, champion_id
FROM feed_entries SEMI JOIN first_deliveries USING (delivery_id)
WHERE list_name = 'players' AND team_id IN (100, 200) AND position IS NOT NULL AND champion_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, team_id, position ORDER BY entry_no) = 1
