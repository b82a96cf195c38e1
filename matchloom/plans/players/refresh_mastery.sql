-- uses: latest_mastery
SELECT
    puuid, champion_id, champion_level, champion_points, tokens_earned,
    CASE WHEN last_play_time >= 1 AND last_play_time < 253402300800000 THEN epoch_ms(last_play_time) END
        AS last_played_at,
    updated_at
FROM latest_mastery
