-- uses: source_verdicts
SELECT
    row_no,
    (SELECT coalesce(max(id), 0) FROM player_stats) + row_number() OVER (ORDER BY row_no) AS id,
    cells['match_id'] AS match_id,
    cells['team_id']::INTEGER AS team_id,
    cells['position'] AS position,
    cells['champion_id']::BIGINT AS champion_id,
    cells['kills']::INTEGER AS kills,
    cells['deaths']::INTEGER AS deaths,
    cells['gold_earned']::INTEGER AS gold_earned,
    map_concat(MAP {'enemy_champion_immobilizations': '0'}, cells)['enemy_champion_immobilizations']::INTEGER
        AS enemy_champion_immobilizations,
    cells['puuid'] AS puuid
FROM source_verdicts
WHERE table_name = 'player_stats' AND inserted
