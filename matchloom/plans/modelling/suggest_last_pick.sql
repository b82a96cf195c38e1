-- uses: clean_picks, bans
WITH relations AS (
    SELECT
        match_id, own.team_id, own.patch_order, own.win, own.champion_id AS candidate,
        other.role AS other_role, other.champion_id AS other_champion
    FROM clean_picks own JOIN clean_picks other USING (match_id)
    WHERE own.role = 'support' AND (own.team_id = other.team_id) = (other.role != 'support')
),
records AS (
    SELECT candidate, other_role, other_champion, count(*) AS games, sum(win) AS wins
    FROM relations
    WHERE patch_order < 16000
    GROUP BY ALL
),
taken AS (
    SELECT match_id, champion_id AS candidate FROM clean_picks WHERE NOT (team_id = 200 AND role = 'support')
    UNION SELECT match_id, champion_id FROM bans
),
options AS (
    SELECT match_id, other_role, other_champion, unnest((SELECT list(DISTINCT candidate) FROM records)) AS candidate
    FROM relations
    WHERE patch_order >= 16000 AND team_id = 200
),
scores AS (
    SELECT match_id, candidate, (coalesce(sum(wins), 0) + 10) / (coalesce(sum(games), 0) + 20) AS score
    FROM options
    ANTI JOIN taken USING (match_id, candidate)
    LEFT JOIN records USING (candidate, other_role, other_champion)
    GROUP BY ALL
)
SELECT
    match_id,
    row_number() OVER (PARTITION BY match_id ORDER BY score DESC, candidate)::INTEGER AS place,
    candidate AS champion_id,
    score
FROM scores
QUALIFY place <= 3
