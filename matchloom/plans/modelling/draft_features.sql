-- uses: clean_picks
WITH dated AS (
    SELECT * FROM clean_picks WHERE patch IS NOT NULL
),
facts AS (
    SELECT match_id, team_id, patch_order, win, 'champion' AS kind, champion_id::VARCHAR AS fact FROM dated
    UNION ALL
    SELECT
        match_id, own.team_id, own.patch_order, own.win, IF(own.team_id = other.team_id, 'synergy', 'matchup'),
        concat_ws(' ', own.role, own.champion_id, other.role, other.champion_id)
    FROM dated own JOIN dated other USING (match_id)
    WHERE IF(own.team_id = other.team_id, own.role < other.role, own.role = other.role)
),
rated AS (
    SELECT
        *,
        coalesce(
            avg(win) OVER (PARTITION BY fact ORDER BY patch_order RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            0.5
        ) AS rate
    FROM facts
)
SELECT
    match_id,
    team_id,
    avg(rate) FILTER (kind = 'champion') AS champion_winrate,
    avg(rate) FILTER (kind = 'synergy') AS synergy_winrate,
    avg(rate) FILTER (kind = 'matchup') AS matchup_winrate,
    win
FROM rated
GROUP BY ALL
