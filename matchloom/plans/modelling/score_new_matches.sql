-- uses: clean_picks, feed_picks
WITH weights AS (
    SELECT champion_id, ln((sum(win) + 10) / (sum(1 - win) + 10)) AS weight FROM clean_picks GROUP BY champion_id
),
side AS (
    SELECT (count(*) FILTER (win = 1) + 1) / (count(*) + 2) AS prior
    FROM clean_picks
    WHERE team_id = 100 AND role = 'top'
),
drafts AS (
    SELECT match_id, sum(IF(team_id = 100, 1, -1) * coalesce(weight, 0)) AS edge
    FROM feed_picks LEFT JOIN weights USING (champion_id)
    WHERE position IN ('top', 'jungle', 'mid', 'adc', 'support')
    GROUP BY match_id
    HAVING count(*) = 10
),
scores AS (
    SELECT 'side_prior' AS model, match_id, (SELECT prior FROM side) AS probability FROM drafts
    UNION ALL
    SELECT 'champion_odds', match_id, 1 / (1 + exp(-edge)) FROM drafts
)
SELECT *, IF(round(probability, 9) >= 0.5, 100, 200) AS predicted_winner FROM scores
