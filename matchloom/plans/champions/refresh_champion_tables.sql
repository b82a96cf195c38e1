-- uses: matches, champion_facts
SELECT
    kind, patch, champion_id, role, other_champion_id, other_role,
    count(*) AS games,
    sum((team_id = winner)::INTEGER)::BIGINT AS wins
FROM champion_facts JOIN matches USING (match_id)
WHERE winner IS NOT NULL AND patch IS NOT NULL
GROUP BY ALL
