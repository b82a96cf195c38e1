-- uses: matches, stored_rows
SELECT
    table_name,
    count(match_id) AS rows_before,
    count(*) FILTER (patch_order < 15010) AS deleted,
    rows_before - deleted AS rows_after
FROM (SELECT unnest(['match_info', 'team_stats', 'player_stats', 'match_timeline', 'match_events']) AS table_name)
LEFT JOIN stored_rows USING (table_name)
LEFT JOIN matches USING (match_id)
GROUP BY table_name
