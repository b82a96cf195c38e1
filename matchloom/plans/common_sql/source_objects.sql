-- The source rows that are complete JSON objects.
SELECT * REPLACE (CASE WHEN json_valid(row_json) THEN row_json END AS row_json)
FROM source_rows
WHERE CASE WHEN json_valid(row_json) THEN json_type(row_json) = 'OBJECT' END
