-- uses: matches, slot_rows
WITH shares AS (
    SELECT
        role, patch, patch_order, champion_id, count(*) AS picks,
        count(*) / sum(count(*)) OVER (PARTITION BY role, patch) AS share
    FROM slot_rows JOIN matches USING (match_id)
    WHERE patch IS NOT NULL
    GROUP BY role, patch, patch_order, champion_id
),
succession AS (
    SELECT role, patch, lag(patch) OVER (PARTITION BY role ORDER BY patch_order) AS previous_patch
    FROM shares
    GROUP BY role, patch, patch_order
),
changes AS (
    SELECT
        s.patch, s.role, previous_patch, champion_id,
        sum(picks) FILTER (shares.patch = s.patch) AS picks,
        sum(IF(shares.patch = s.patch, share, -share)) AS change,
        bool_and(shares.patch = s.patch) AS is_new
    FROM succession s JOIN shares ON shares.role = s.role AND shares.patch IN (s.patch, previous_patch)
    WHERE previous_patch IS NOT NULL
    GROUP BY ALL
)
SELECT
    patch, role, previous_patch, sum(picks)::BIGINT AS picks, sum(abs(change)) / 2 AS drift,
    count(*) FILTER (is_new) AS new_champions
FROM changes
GROUP BY ALL
