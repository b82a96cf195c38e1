-- One row per ban.
SELECT *
FROM (
    SELECT
        id,
        match_id,
        team_id,
        unnest([1, 2, 3, 4, 5]) AS ban_slot,
        unnest([ban_1_champion_id, ban_2_champion_id, ban_3_champion_id, ban_4_champion_id, ban_5_champion_id])
            AS champion_id,
        unnest([ban_1_name, ban_2_name, ban_3_name, ban_4_name, ban_5_name]) AS champion_name
    FROM team_stats
)
WHERE champion_id >= 1
