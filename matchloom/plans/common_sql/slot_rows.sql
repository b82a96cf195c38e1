-- The player rows that fill a slot.
SELECT *, position AS role
FROM player_stats
WHERE team_id IN (100, 200) AND position IN ('top', 'jungle', 'mid', 'adc', 'support')
