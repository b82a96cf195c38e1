-- uses: slot_picks
SELECT puuid, role, count(*) AS games, sum(win)::BIGINT AS wins FROM slot_picks WHERE puuid IS NOT NULL GROUP BY ALL
