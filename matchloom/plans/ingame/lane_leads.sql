-- uses: slot_rows
WITH leads AS (
    SELECT
        champion_id,
        role,
        minute,
        list_transform(
            ['gold', 'xp', 'cs'],
            lambda metric: (cells ->> concat_ws('_', 'team', team_id, role, metric))::BIGINT
                - (cells ->> concat_ws('_', 'team', 300 - team_id, role, metric))::BIGINT
        ) AS ahead
    FROM slot_rows
    JOIN (SELECT match_id, minute, to_json(t) AS cells FROM match_timeline t WHERE minute IN (10, 15)) USING (match_id)
)
SELECT
    champion_id, role, minute, count(*) AS games,
    avg(ahead[1]) AS gold_lead, avg(ahead[2]) AS xp_lead, avg(ahead[3]) AS cs_lead,
    avg((ahead[1] > 0)::INTEGER) AS ahead_share
FROM leads
WHERE list_count(ahead) = 3
GROUP BY ALL
