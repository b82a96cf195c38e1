-- uses: source_verdicts, core_sizes
SELECT
    table_name,
    count(row_no) AS rows_read,
    count(*) FILTER (v.inserted) AS inserted,
    count(*) FILTER (NOT v.inserted AND reason IS NULL) AS duplicate,
    count(reason) AS rejected,
    row_count + count(*) FILTER (v.inserted) AS target_rows,
    CASE WHEN rows_read = 0 THEN 'skip' WHEN rows_read = target_rows THEN 'ok' ELSE 'mismatch' END AS status
FROM core_sizes LEFT JOIN source_verdicts v USING (table_name)
GROUP BY table_name, row_count
