-- uses: source_cells
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_number) AS number_rows,
    count(*) FILTER (kind = 'VARCHAR') AS string_rows,
    count(*) FILTER (kind = 'NULL') AS null_rows,
    count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_rows,
    any_value(objects) - count(*) AS absent_rows,
    bool_or(column_type IS NOT NULL) AS in_target
FROM source_cells JOIN (SELECT table_name, count(*) AS objects FROM source_objects GROUP BY ALL) USING (table_name)
GROUP BY table_name, column_name
