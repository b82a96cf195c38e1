-- uses: core_sizes
SELECT 'no_snapshot' AS scenario, table_name, column_count, 0::BIGINT AS row_count FROM core_sizes
UNION ALL SELECT 'restored', table_name, column_count, row_count FROM core_sizes
UNION ALL SELECT 'existing', table_name, column_count, IF(table_name = 'patches', row_count, 0) FROM core_sizes
