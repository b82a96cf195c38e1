-- uses: gold_totals
SELECT match_id, minute, team_100_gold, team_200_gold, gold_diff FROM gold_totals
