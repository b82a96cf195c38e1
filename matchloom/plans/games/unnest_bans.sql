-- uses: bans
SELECT match_id, team_id, ban_slot, champion_id, champion_name FROM bans
