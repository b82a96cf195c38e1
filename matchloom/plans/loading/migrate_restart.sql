-- uses: source_verdicts, core_sizes
SELECT
    table_name,
    CASE WHEN not_reached THEN 0 ELSE added END AS first_inserted,
    CASE WHEN not_reached OR table_name = 'match_events' THEN added ELSE 0 END AS second_inserted,
    row_count + first_inserted + second_inserted AS target_rows
FROM (
    SELECT
        table_name,
        row_count,
        table_name IN ('collection_progress', 'summoner_elo_history') AS not_reached,
        count(*) FILTER (inserted) AS added
    FROM core_sizes LEFT JOIN source_verdicts USING (table_name)
    GROUP BY ALL
)
