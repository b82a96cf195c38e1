-- uses: first_deliveries, feed_entries
WITH frames AS (
    SELECT *
    FROM feed_entries SEMI JOIN first_deliveries USING (delivery_id)
    WHERE list_name = 'frames' AND minute IS NOT NULL
        AND team_id IN (100, 200) AND position IN ('top', 'jungle', 'mid', 'adc', 'support')
    QUALIFY row_number() OVER (PARTITION BY match_id, minute, team_id, position ORDER BY entry_no) = 1
)
SELECT
    match_id,
    minute,
    max(metrics[1]) FILTER (team_id = 100 AND position = 'top') AS team_100_top_gold,
    max(metrics[1]) FILTER (team_id = 100 AND position = 'jungle') AS team_100_jungle_gold,
    max(metrics[1]) FILTER (team_id = 100 AND position = 'mid') AS team_100_mid_gold,
    max(metrics[1]) FILTER (team_id = 100 AND position = 'adc') AS team_100_adc_gold,
    max(metrics[1]) FILTER (team_id = 100 AND position = 'support') AS team_100_support_gold,
    max(metrics[1]) FILTER (team_id = 200 AND position = 'top') AS team_200_top_gold,
    max(metrics[1]) FILTER (team_id = 200 AND position = 'jungle') AS team_200_jungle_gold,
    max(metrics[1]) FILTER (team_id = 200 AND position = 'mid') AS team_200_mid_gold,
    max(metrics[1]) FILTER (team_id = 200 AND position = 'adc') AS team_200_adc_gold,
    max(metrics[1]) FILTER (team_id = 200 AND position = 'support') AS team_200_support_gold,
    max(metrics[2]) FILTER (team_id = 100 AND position = 'top') AS team_100_top_level,
    max(metrics[2]) FILTER (team_id = 100 AND position = 'jungle') AS team_100_jungle_level,
    max(metrics[2]) FILTER (team_id = 100 AND position = 'mid') AS team_100_mid_level,
    max(metrics[2]) FILTER (team_id = 100 AND position = 'adc') AS team_100_adc_level,
    max(metrics[2]) FILTER (team_id = 100 AND position = 'support') AS team_100_support_level,
    max(metrics[2]) FILTER (team_id = 200 AND position = 'top') AS team_200_top_level,
    max(metrics[2]) FILTER (team_id = 200 AND position = 'jungle') AS team_200_jungle_level,
    max(metrics[2]) FILTER (team_id = 200 AND position = 'mid') AS team_200_mid_level,
    max(metrics[2]) FILTER (team_id = 200 AND position = 'adc') AS team_200_adc_level,
    max(metrics[2]) FILTER (team_id = 200 AND position = 'support') AS team_200_support_level,
    max(metrics[3]) FILTER (team_id = 100 AND position = 'top') AS team_100_top_xp,
    max(metrics[3]) FILTER (team_id = 100 AND position = 'jungle') AS team_100_jungle_xp,
    max(metrics[3]) FILTER (team_id = 100 AND position = 'mid') AS team_100_mid_xp,
    max(metrics[3]) FILTER (team_id = 100 AND position = 'adc') AS team_100_adc_xp,
    max(metrics[3]) FILTER (team_id = 100 AND position = 'support') AS team_100_support_xp,
    max(metrics[3]) FILTER (team_id = 200 AND position = 'top') AS team_200_top_xp,
    max(metrics[3]) FILTER (team_id = 200 AND position = 'jungle') AS team_200_jungle_xp,
    max(metrics[3]) FILTER (team_id = 200 AND position = 'mid') AS team_200_mid_xp,
    max(metrics[3]) FILTER (team_id = 200 AND position = 'adc') AS team_200_adc_xp,
    max(metrics[3]) FILTER (team_id = 200 AND position = 'support') AS team_200_support_xp,
    max(metrics[4]) FILTER (team_id = 100 AND position = 'top') AS team_100_top_cs,
    max(metrics[4]) FILTER (team_id = 100 AND position = 'jungle') AS team_100_jungle_cs,
    max(metrics[4]) FILTER (team_id = 100 AND position = 'mid') AS team_100_mid_cs,
    max(metrics[4]) FILTER (team_id = 100 AND position = 'adc') AS team_100_adc_cs,
    max(metrics[4]) FILTER (team_id = 100 AND position = 'support') AS team_100_support_cs,
    max(metrics[4]) FILTER (team_id = 200 AND position = 'top') AS team_200_top_cs,
    max(metrics[4]) FILTER (team_id = 200 AND position = 'jungle') AS team_200_jungle_cs,
    max(metrics[4]) FILTER (team_id = 200 AND position = 'mid') AS team_200_mid_cs,
    max(metrics[4]) FILTER (team_id = 200 AND position = 'adc') AS team_200_adc_cs,
    max(metrics[4]) FILTER (team_id = 200 AND position = 'support') AS team_200_support_cs
FROM frames
GROUP BY match_id, minute
