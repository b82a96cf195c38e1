-- Both teams' gold per match and minute.
SELECT
    match_id,
    minute,
    team_100_top_gold::BIGINT + team_100_jungle_gold + team_100_mid_gold + team_100_adc_gold + team_100_support_gold
        AS team_100_gold,
    team_200_top_gold::BIGINT + team_200_jungle_gold + team_200_mid_gold + team_200_adc_gold + team_200_support_gold
        AS team_200_gold,
    team_100_gold - team_200_gold AS gold_diff
FROM match_timeline
