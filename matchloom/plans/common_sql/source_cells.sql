-- Every member of every source object, with its value converted to the declared type and shown as text.
-- uses: source_objects, core_columns
WITH members AS (
    SELECT row_no, table_name, row_json, key AS column_name, type AS kind, value ->> '$' AS text
    FROM source_objects, json_each(row_json)
)
SELECT
    * EXCLUDE (row_json),
    kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
    CASE
        WHEN kind = 'DOUBLE' THEN TRY_CAST(round(TRY_CAST(text AS DOUBLE)) AS HUGEINT)
        WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(text) AS HUGEINT)
    END AS whole,
    CASE
        WHEN column_type = 'SMALLINT' THEN TRY_CAST(whole AS SMALLINT)::VARCHAR
        WHEN column_type = 'INTEGER' THEN TRY_CAST(whole AS INTEGER)::VARCHAR
        WHEN column_type = 'BIGINT' THEN TRY_CAST(whole AS BIGINT)::VARCHAR
        WHEN column_type = 'VARCHAR' AND kind = 'VARCHAR' THEN text
        WHEN column_type = 'VARCHAR' AND is_number
            THEN regexp_extract(row_json, '"' || column_name || '"\s*:\s*([-+.0-9eE]+)', 1)
        WHEN column_type = 'DATE' AND regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN TRY_CAST(text AS DATE)::VARCHAR
        WHEN column_type = 'TIMESTAMP'
            AND regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN TRY_CAST(text AS TIMESTAMP)::VARCHAR
    END AS converted
FROM members LEFT JOIN core_columns USING (table_name, column_name)
