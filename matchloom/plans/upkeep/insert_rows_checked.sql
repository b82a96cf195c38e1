WITH offers AS (
    SELECT 1 AS insert_no, id, NULL AS last_id, TIMESTAMP '2026-03-01' AS offered_time,
        CASE
            WHEN puuid IS NULL THEN 'missing_required'
            WHEN id > min(id) OVER (PARTITION BY puuid) THEN 'duplicate'
            ELSE 'inserted'
        END AS outcome
    FROM player_stats
    UNION ALL
    SELECT 2, id, 0, recorded_at,
        CASE
            WHEN puuid NOT IN (SELECT puuid FROM player_stats WHERE puuid IS NOT NULL) THEN 'orphan'
            WHEN id > min(id) OVER (PARTITION BY puuid, patch) THEN 'duplicate'
            ELSE 'inserted'
        END
    FROM (SELECT DISTINCT * FROM rank_observations)
    UNION ALL
    SELECT 3, id, (SELECT coalesce(max(id), 0) FROM collection_progress), TIMESTAMP '2026-03-01',
        CASE
            WHEN found_via IS NULL THEN 'inserted'
            WHEN found_via IN (SELECT puuid FROM collection_progress) THEN 'duplicate'
            WHEN id > min(id) OVER (PARTITION BY found_via) THEN 'duplicate'
            ELSE 'inserted'
        END
    FROM (SELECT DISTINCT id, found_via FROM match_feed)
)
SELECT insert_no, id AS source_id, outcome,
    CASE WHEN outcome = 'inserted' THEN last_id + row_number() OVER (PARTITION BY insert_no, outcome ORDER BY id) END
        AS new_id,
    CASE WHEN outcome = 'inserted' THEN offered_time END AS row_time
FROM offers
