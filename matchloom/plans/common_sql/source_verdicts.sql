-- What a load does with each source row of a core table: reject it for a reason, skip it, or insert it.
-- uses: source_cells, stored_rows
WITH targeted AS (
    SELECT row_no, table_name FROM source_rows SEMI JOIN core_columns USING (table_name)
),
own_faults AS (
    SELECT row_no, 1 AS precedence, 'malformed' AS reason, NULL AS column_name
    FROM targeted ANTI JOIN source_objects USING (row_no)
    UNION ALL
    SELECT row_no, 2, 'unknown_column', column_name FROM source_cells WHERE column_type IS NULL AND column_name != 'id'
    UNION ALL
    SELECT row_no, 3, 'bad_type', column_name
    FROM source_cells
    WHERE kind != 'NULL' AND converted IS NULL AND column_name != 'id'
    UNION ALL
    SELECT row_no, 4, 'missing_required', column_name
    FROM (SELECT * FROM targeted JOIN core_columns USING (table_name) WHERE required)
    ANTI JOIN (SELECT * FROM source_cells WHERE converted IS NOT NULL) USING (row_no, column_name)
),
parents AS (
    SELECT 'match_id' AS column_name, match_id AS converted FROM match_info
    UNION
    SELECT column_name, converted
    FROM source_cells ANTI JOIN own_faults USING (row_no)
    WHERE table_name IN ('match_info', 'summoners') AND key_place = 1
),
faults AS (
    SELECT * FROM own_faults
    UNION ALL
    SELECT row_no, 5, 'orphan', column_name
    FROM source_cells ANTI JOIN parents USING (column_name, converted)
    WHERE column_name = 'match_id' OR (column_name = 'puuid' AND table_name = 'summoner_elo_history')
),
first_faults AS (
    SELECT * FROM faults QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY precedence, column_name) = 1
),
contents AS (
    SELECT
        row_no,
        map(list(column_name ORDER BY column_name), list(converted ORDER BY column_name)) AS cells,
        list(converted ORDER BY key_place) FILTER (key_place IS NOT NULL AND converted IS NOT NULL) AS natural_key
    FROM source_cells
    GROUP BY row_no
)
SELECT
    row_no,
    table_name,
    reason,
    column_name,
    cells,
    natural_key,
    stored.natural_key IS NOT NULL AS key_is_stored,
    min(row_no) FILTER (reason IS NULL) OVER (PARTITION BY table_name, natural_key) AS first_row_no,
    reason IS NULL AND (natural_key IS NULL OR (NOT key_is_stored AND row_no = first_row_no)) AS inserted
FROM targeted
LEFT JOIN first_faults USING (row_no)
LEFT JOIN contents USING (row_no)
LEFT JOIN (SELECT DISTINCT table_name, natural_key FROM stored_rows) stored USING (table_name, natural_key)
