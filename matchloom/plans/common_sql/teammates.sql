-- Every time that two individuals were in one team.
-- uses: individuals
SELECT match_id, team_id, a.puuid AS puuid_a, b.puuid AS puuid_b
FROM individuals a JOIN individuals b USING (match_id, team_id)
WHERE team_id IN (100, 200) AND a.puuid < b.puuid
