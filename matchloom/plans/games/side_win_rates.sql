-- uses: matches
SELECT
    (3 - grouping(patch) - grouping(region) - grouping(source_elo))::INTEGER AS depth,
    patch,
    region,
    source_elo,
    count(*) AS games,
    avg(team_100_win) AS team_100_winrate
FROM matches
WHERE winner IS NOT NULL
GROUP BY ROLLUP (patch, region, source_elo)
HAVING count(*) > 0
