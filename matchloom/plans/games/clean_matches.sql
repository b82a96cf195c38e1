-- uses: slot_rows
WITH judged AS (
    SELECT
        match_id,
        coalesce(found, 0)::INTEGER AS slots_filled,
        CASE
            WHEN coalesce(queue_id, 0) != 420 THEN 'queue'
            WHEN coalesce(team_100_win, 2) NOT IN (0, 1) THEN 'outcome'
            WHEN 1 IN (team_100_early_surrendered, team_200_early_surrendered) THEN 'early_surrender'
            WHEN coalesce(game_duration, 0) < 300 THEN 'duration'
            WHEN slots_filled < 10 THEN 'slots'
        END AS reason
    FROM match_info LEFT JOIN (SELECT match_id, count(*) AS found FROM slot_rows GROUP BY match_id) USING (match_id)
)
SELECT match_id, reason IS NULL AS keep, reason, slots_filled FROM judged
