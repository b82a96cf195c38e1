-- uses: slot_rows
SELECT
    match_id,
    list(champion_id ORDER BY place) FILTER (team_id = 100) AS team_100_champions,
    list(champion_id ORDER BY place) FILTER (team_id = 200) AS team_200_champions
FROM (SELECT *, list_position(['top', 'jungle', 'mid', 'adc', 'support'], role) AS place FROM slot_rows)
GROUP BY match_id
HAVING count(*) = 10
