-- uses: slot_picks
WITH RECURSIVE members AS (
    SELECT DISTINCT match_id, team_id, win, champion_id
    FROM slot_picks
    QUALIFY count(*) OVER (PARTITION BY match_id, team_id) = 5
),
subsets AS (
    SELECT match_id, team_id, win, champion_id::VARCHAR AS champions, champion_id AS largest, 1 AS set_size FROM members
    UNION ALL
    SELECT match_id, team_id, win, champions || ',' || champion_id, champion_id, set_size + 1
    FROM subsets JOIN members USING (match_id, team_id, win)
    WHERE champion_id > largest
)
SELECT champions, set_size, count(*) AS games, avg(win) AS winrate
FROM subsets
WHERE set_size >= 2
GROUP BY champions, set_size
HAVING count(*) >= 3 AND count(*) * 1000 >= (SELECT count(DISTINCT (match_id, team_id)) FROM members)
