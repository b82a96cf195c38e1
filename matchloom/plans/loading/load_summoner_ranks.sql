-- uses: source_verdicts
WITH loaded AS (
    SELECT
        row_no,
        table_name,
        cells['puuid'] AS puuid,
        map_concat(MAP {'recorded_at': '2026-03-01', 'last_updated_at': '2026-03-01'}, cells) AS filled
    FROM source_verdicts
    WHERE inserted
)
SELECT
    puuid,
    history.filled['patch'] AS patch,
    row_number() OVER (ORDER BY history.row_no) AS id,
    history.filled['tier'] AS tier,
    history.filled['rank'] AS rank,
    history.filled['lp']::INTEGER AS lp,
    history.filled['recorded_at']::TIMESTAMP AS recorded_at,
    player.filled['player_tagline'] AS player_tagline,
    player.filled['last_updated_at']::TIMESTAMP AS last_updated_at
FROM loaded history JOIN loaded player USING (puuid)
WHERE history.table_name = 'summoner_elo_history' AND player.table_name = 'summoners'
