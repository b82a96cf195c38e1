-- uses: clean_picks
SELECT
    match_id,
    patch_order,
    max(champion_id) FILTER (team_id = 100 AND role = 'top') AS team_100_top_champion,
    max(champion_id) FILTER (team_id = 100 AND role = 'jungle') AS team_100_jungle_champion,
    max(champion_id) FILTER (team_id = 100 AND role = 'mid') AS team_100_mid_champion,
    max(champion_id) FILTER (team_id = 100 AND role = 'adc') AS team_100_adc_champion,
    max(champion_id) FILTER (team_id = 100 AND role = 'support') AS team_100_support_champion,
    max(champion_id) FILTER (team_id = 200 AND role = 'top') AS team_200_top_champion,
    max(champion_id) FILTER (team_id = 200 AND role = 'jungle') AS team_200_jungle_champion,
    max(champion_id) FILTER (team_id = 200 AND role = 'mid') AS team_200_mid_champion,
    max(champion_id) FILTER (team_id = 200 AND role = 'adc') AS team_200_adc_champion,
    max(champion_id) FILTER (team_id = 200 AND role = 'support') AS team_200_support_champion,
    max(spell_1) FILTER (team_id = 100 AND role = 'top') AS team_100_top_spell_1,
    max(spell_2) FILTER (team_id = 100 AND role = 'top') AS team_100_top_spell_2,
    max(spell_1) FILTER (team_id = 100 AND role = 'jungle') AS team_100_jungle_spell_1,
    max(spell_2) FILTER (team_id = 100 AND role = 'jungle') AS team_100_jungle_spell_2,
    max(spell_1) FILTER (team_id = 100 AND role = 'mid') AS team_100_mid_spell_1,
    max(spell_2) FILTER (team_id = 100 AND role = 'mid') AS team_100_mid_spell_2,
    max(spell_1) FILTER (team_id = 100 AND role = 'adc') AS team_100_adc_spell_1,
    max(spell_2) FILTER (team_id = 100 AND role = 'adc') AS team_100_adc_spell_2,
    max(spell_1) FILTER (team_id = 100 AND role = 'support') AS team_100_support_spell_1,
    max(spell_2) FILTER (team_id = 100 AND role = 'support') AS team_100_support_spell_2,
    max(spell_1) FILTER (team_id = 200 AND role = 'top') AS team_200_top_spell_1,
    max(spell_2) FILTER (team_id = 200 AND role = 'top') AS team_200_top_spell_2,
    max(spell_1) FILTER (team_id = 200 AND role = 'jungle') AS team_200_jungle_spell_1,
    max(spell_2) FILTER (team_id = 200 AND role = 'jungle') AS team_200_jungle_spell_2,
    max(spell_1) FILTER (team_id = 200 AND role = 'mid') AS team_200_mid_spell_1,
    max(spell_2) FILTER (team_id = 200 AND role = 'mid') AS team_200_mid_spell_2,
    max(spell_1) FILTER (team_id = 200 AND role = 'adc') AS team_200_adc_spell_1,
    max(spell_2) FILTER (team_id = 200 AND role = 'adc') AS team_200_adc_spell_2,
    max(spell_1) FILTER (team_id = 200 AND role = 'support') AS team_200_support_spell_1,
    max(spell_2) FILTER (team_id = 200 AND role = 'support') AS team_200_support_spell_2,
    max(greatest(ban_1_champion_id, 0)) FILTER (team_id = 100) AS team_100_ban_1,
    max(greatest(ban_2_champion_id, 0)) FILTER (team_id = 100) AS team_100_ban_2,
    max(greatest(ban_3_champion_id, 0)) FILTER (team_id = 100) AS team_100_ban_3,
    max(greatest(ban_4_champion_id, 0)) FILTER (team_id = 100) AS team_100_ban_4,
    max(greatest(ban_5_champion_id, 0)) FILTER (team_id = 100) AS team_100_ban_5,
    max(greatest(ban_1_champion_id, 0)) FILTER (team_id = 200) AS team_200_ban_1,
    max(greatest(ban_2_champion_id, 0)) FILTER (team_id = 200) AS team_200_ban_2,
    max(greatest(ban_3_champion_id, 0)) FILTER (team_id = 200) AS team_200_ban_3,
    max(greatest(ban_4_champion_id, 0)) FILTER (team_id = 200) AS team_200_ban_4,
    max(greatest(ban_5_champion_id, 0)) FILTER (team_id = 200) AS team_200_ban_5,
    team_100_win::INTEGER AS label
FROM (SELECT *, coalesce(summoner_1_id, 0) AS spell_1, coalesce(summoner_2_id, 0) AS spell_2 FROM clean_picks)
LEFT JOIN team_stats USING (match_id, team_id)
GROUP BY match_id, patch_order, team_100_win
