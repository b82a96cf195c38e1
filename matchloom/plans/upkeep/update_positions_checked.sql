WITH aliases (position, role) AS (
    VALUES ('TOP', 'top'), ('JUNGLE', 'jungle'), ('MIDDLE', 'mid'), ('BOTTOM', 'adc'), ('UTILITY', 'support')
),
try_1 AS (
    SELECT
        match_id, team_id, position, role IS NOT NULL AS selected, coalesce(role, position) AS proposed,
        selected AND count(*) OVER (PARTITION BY match_id, team_id, proposed) > 1 AS violation
    FROM player_stats LEFT JOIN aliases USING (position)
),
after_1 AS (SELECT *, IF(bool_or(violation) OVER (), position, proposed) AS result FROM try_1),
try_2 AS (
    SELECT
        match_id, team_id, result AS position, result NOT IN ('top', 'jungle', 'mid', 'adc', 'support') AS chosen,
        IF(chosen, 'mid', result) AS offered,
        chosen AND count(*) OVER (PARTITION BY match_id, team_id, offered) > 1 AS violation
    FROM after_1
),
after_2 AS (SELECT *, IF(bool_or(violation) OVER (), position, offered) AS result FROM try_2),
attempts AS (
    SELECT 1 AS update_no, selected, violation, result FROM after_1
    UNION ALL SELECT 2, chosen, violation, result FROM after_2
    UNION ALL SELECT 3, result = '', result = '', result FROM after_2
    UNION ALL SELECT unnest([1, 2, 3]), false, false, NULL
)
SELECT
    update_no,
    count(*) FILTER (selected) AS matched_rows,
    count(*) FILTER (violation) AS violations,
    violations = 0 AS applied,
    count(*) FILTER (result IN ('top', 'jungle', 'mid', 'adc', 'support')) AS role_rows
FROM attempts
GROUP BY update_no
