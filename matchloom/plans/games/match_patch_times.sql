-- uses: matches
SELECT
    match_id,
    patch,
    patch_order,
    epoch_ms(start_ms) AS started_at,
    release_date,
    (started_at::DATE - release_date)::INTEGER AS patch_age_days
FROM matches LEFT JOIN patches USING (patch)
