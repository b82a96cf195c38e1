-- uses: core_sizes
SELECT table_name, row_count, CASE WHEN serial THEN coalesce(largest, 1) END AS high_water
FROM core_sizes LEFT JOIN (SELECT table_name, max(id) AS largest FROM stored_rows GROUP BY ALL) USING (table_name)
