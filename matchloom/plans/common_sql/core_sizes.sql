-- The size of each core table.
-- uses: core_columns, stored_rows
SELECT
    table_name,
    count(*)::INTEGER AS column_count,
    bool_or(column_name = 'id') AS serial,
    (SELECT count(*) FROM stored_rows WHERE stored_rows.table_name = core_columns.table_name) AS row_count
FROM core_columns
GROUP BY table_name
