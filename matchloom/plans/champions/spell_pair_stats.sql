-- uses: slot_picks
SELECT
    champion_id,
    role,
    least(summoner_1_id, summoner_2_id) AS spell_low,
    greatest(summoner_1_id, summoner_2_id) AS spell_high,
    count(*) AS games,
    avg(win) AS winrate,
    count(*) / sum(count(*)) OVER (PARTITION BY champion_id, role) AS use_share
FROM slot_picks
WHERE summoner_1_id IS NOT NULL AND summoner_2_id IS NOT NULL
GROUP BY champion_id, role, spell_low, spell_high
