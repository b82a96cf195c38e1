-- uses: teammates, matches
SELECT puuid_a, puuid_b, count(*) AS games, count(*) FILTER (team_id = winner) AS wins, wins / games AS winrate
FROM teammates JOIN matches USING (match_id)
WHERE winner IS NOT NULL
GROUP BY puuid_a, puuid_b
HAVING count(*) >= 3
