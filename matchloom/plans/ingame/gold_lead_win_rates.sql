-- uses: gold_totals, matches
SELECT
    minute,
    least(abs(gold_diff) // 1000, 10)::INTEGER AS lead_thousands,
    count(*) AS games,
    count(*) FILTER ((gold_diff > 0) = (winner = 100)) AS leader_wins,
    leader_wins / games AS leader_winrate
FROM gold_totals JOIN matches USING (match_id)
WHERE winner IS NOT NULL AND gold_diff != 0
GROUP BY minute, lead_thousands
