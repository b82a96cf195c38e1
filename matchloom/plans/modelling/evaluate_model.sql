-- uses: clean_picks
WITH weights AS (
    SELECT champion_id, ln((sum(win) + 10) / (sum(1 - win) + 10)) AS weight
    FROM clean_picks
    WHERE patch_order < 16000
    GROUP BY champion_id
),
games AS (
    SELECT
        match_id, patch, team_100_win AS label,
        round(1 / (1 + exp(-sum(IF(team_id = 100, 1, -1) * coalesce(weight, 0)))), 9) AS probability
    FROM clean_picks LEFT JOIN weights USING (champion_id)
    WHERE patch_order >= 16000
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY patch ORDER BY probability)
            + (count(*) OVER (PARTITION BY patch, probability) - 1) / 2 AS mid_rank
    FROM (SELECT unnest([patch, 'all']) AS patch, label, probability FROM games)
)
SELECT
    patch,
    count(*) AS games,
    avg(-ln(greatest(IF(label = 1, probability, 1 - probability), 1e-15))) AS log_loss,
    avg(((probability >= 0.5) = (label = 1))::INTEGER) AS accuracy,
    (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM ranked
GROUP BY patch
