-- uses: first_events, matches
SELECT
    patch, objective, count(*) AS games, avg((credited = winner)::INTEGER) AS winrate,
    avg(timestamp_ms / 1000) AS mean_seconds
FROM first_events JOIN matches USING (match_id)
WHERE winner IS NOT NULL AND patch IS NOT NULL
GROUP BY ALL
