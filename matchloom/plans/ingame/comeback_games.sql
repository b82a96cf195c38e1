-- uses: gold_totals, matches
WITH deficits AS (
    SELECT
        match_id, winner, minute, IF(winner = 200, gold_diff, -gold_diff) AS deficit,
        lag(gold_diff) OVER (PARTITION BY match_id ORDER BY minute)::DOUBLE * gold_diff < 0 AS turned
    FROM gold_totals JOIN matches USING (match_id)
    WHERE winner IS NOT NULL AND gold_diff != 0
)
SELECT
    match_id, winner, max(deficit) AS max_deficit, first(minute ORDER BY deficit DESC, minute) AS deficit_minute,
    count(*) FILTER (turned)::INTEGER AS lead_changes
FROM deficits
GROUP BY ALL
HAVING max(deficit) >= 1000
